"""BPE encoding and decoding with a segment tree over adjacent pair ranks.

Each leaf of the tree holds the merge rank of one adjacent pair of symbols,
so the root always names the leftmost pair of lowest rank.  A merge changes
three leaves, each updated in logarithmic time, and encoding ends when no
leaf holds a rank.  A piece of n symbols takes O(n log n) steps, which keeps
very long unbroken strings affordable.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm.word_pieces import PieceCache, PieceSplitter

NO_MERGE = 1 << 62
#: Results are handed over after so many texts, since they take more memory than the texts.
TEXTS_AT_ONCE = 500


class WordBpe:
    """Encoder and decoder of one tokenizer file with word-end symbols.

    The tokenizer library normalises and splits distinct pieces, so that
    both follow its Unicode tables; merging and decoding are done here.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.splitter = PieceSplitter(path)
        model = self.splitter.spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError(f"{path} is not a BPE file with a word-end suffix")
        self.library = Tokenizer.from_file(path)
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[self.vocab[left], self.vocab[right]] = (rank, self.vocab[left + right])
        self.special = self.splitter.special
        self.tokens = {number: token for token, number in chain(self.vocab.items(), self.special.items())}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.ids_of = PieceCache(self.encode_piece)

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; none for a null or blank one."""
        return np.frombuffer(b"".join(map(self.ids_of.__getitem__, self.splitter.split(text))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own strings, joined by single spaces."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))

    def encode_piece(self, piece: str) -> bytes:
        """Ids of a piece of text, special tokens written in it included, as 32-bit integers."""
        if piece.isascii() and piece.isalpha() and piece.islower():  # one word, normal as it is
            return np.array(self.encode_word(piece), np.int32).tobytes()
        ids: list[int] = []
        for part in self.special_pattern.split(piece) if self.special_pattern else [piece]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                normal = self.library.normalizer.normalize_str(part)
                for word, _ in self.library.pre_tokenizer.pre_tokenize_str(normal):
                    ids += self.encode_word(word)
        return np.array(ids, np.int32).tobytes()

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given with a character for each of its bytes."""
        letters = [*word[:-1], word[-1] + self.suffix]
        return self.merge([self.vocab[letter] for letter in letters])

    def merge(self, ids: list[int]) -> list[int]:
        """Apply merges, lowest rank first and leftmost among equals."""
        count = len(ids)
        if count < 2:
            return ids
        merges = self.merges
        width = 1 << (count - 1).bit_length()
        # A leaf is rank * width + position, so that equal ranks order by position.
        tree = [NO_MERGE] * (2 * width)
        for at in range(count - 1):
            found = merges.get((ids[at], ids[at + 1]))
            if found:
                tree[width + at] = found[0] * width + at
        for node in range(width - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right

        def put(at: int, value: int) -> None:
            node = width + at
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    return
                tree[node] = value

        def rank(at: int, after: int) -> int:
            found = merges.get((ids[at], ids[after])) if after < count else None
            return found[0] * width + at if found else NO_MERGE

        following = list(range(1, count + 1))
        preceding = list(range(-1, count))
        while tree[1] != NO_MERGE:
            at = tree[1] % width
            gone = following[at]
            ids[at] = merges[ids[at], ids[gone]][1]
            ids[gone] = -1
            after = following[gone]
            following[at] = after
            preceding[after] = at
            put(gone, NO_MERGE)
            put(at, rank(at, after))
            if preceding[at] >= 0:
                put(preceding[at], rank(preceding[at], at))
        return [number for number in ids if number >= 0]


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """One encoder per worker process and file."""
    return WordBpe(path)


def encode_and_decode(text: Column, tokenizer_path: str) -> Column:
    """A struct of a text's token ``ids`` and the text ``decoded`` from them.

    ``tokenizer_path`` must be readable on every executor.  Null and blank
    texts have no ids and decode to an empty string; special tokens written
    inside a text become their own ids, as the file's library does it.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(tokenizer_path)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                encoded, decoded = [], []
                for value in batch.slice(start, TEXTS_AT_ONCE):
                    ids = bpe.encode(value.as_py())
                    encoded.append(ids)
                    decoded.append(bpe.decode(ids))
                offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(offsets, np.concatenate(encoded)), pa.array(decoded, pa.string())], ["ids", "decoded"]
                )

    return codec(text)
