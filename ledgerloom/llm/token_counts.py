"""Token counts without token ids.

A text's token count is the sum, over its distinct pre-tokens, of how often
the pre-token occurs times how many tokens it has.  The second factor is
asked of the tokenizer library once per distinct pre-token and kept, so the
library sees the vocabulary of the corpus rather than the corpus.  Both the
frequencies and the join with the counts stay inside the task that reads the
text: shuffling a row per document and pre-token would move more than the
texts themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm.word_pieces import PieceCache, PieceSplitter


class TokenCounter:
    """Counts for one tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.splitter = PieceSplitter(path)
        self.size_of = PieceCache(lambda piece: len(self.tokenizer.encode(piece, add_special_tokens=False)))

    def count(self, text: str | None) -> int:
        size_of = self.size_of
        return sum(times * size_of[piece] for piece, times in Counter(self.splitter.split(text)).items())


@lru_cache(maxsize=2)
def load(path: str) -> TokenCounter:
    """One counter per worker process and file."""
    return TokenCounter(path)


def count_tokens(text: Column, tokenizer_path: str) -> Column:
    """Tokens of a whole text; 0 if it is null or blank.

    ``tokenizer_path`` must be readable on every executor.  No begin, end or
    padding tokens are added; special tokens written inside a text count as
    the library counts them by default.
    """

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = load(tokenizer_path)
        for batch in batches:
            yield pa.array([counter.count(value.as_py()) for value in batch], pa.int64())

    return counted(text)
