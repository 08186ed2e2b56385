"""Splitting text into pre-tokens for lower-casing, space-dropping BPE files.

No token of such a file spans a pre-token, so counts and ids can be worked
out once per distinct pre-token and kept.  Texts of ordinary Latin letters
are split here with one pattern; any other text is cut at white space and
its chunks are left to the tokenizer library's own Unicode tables.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

#: The split pattern whose pre-tokens ``plain_pieces`` finds.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_LETTERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-ɏ"
_LATIN_PIECE = re.compile(rf"[{_LETTERS}]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[^\s{_LETTERS}0-9]+")
# Beyond the Latin blocks, numbers that are no digits, and separators that only Python splits at.
_NOT_PLAIN = re.compile("[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbeɐ-\U0010ffff]")
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")


class PieceSplitter:
    """Pre-tokens of whole texts for one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.spec = json.load(file)
        splits = [step["pattern"]["Regex"] for step in self.spec["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split"]
        if splits != [SPLIT_PATTERN]:
            raise ValueError(f"{path} splits texts by other rules than these operators know")
        self.special = {token["content"]: token["id"] for token in self.spec["added_tokens"]}

    def split(self, text: str | None) -> list[str]:
        """Units that can be tokenized one by one, in order: none for a null
        or blank text, pre-tokens for a plain one, else space-free chunks."""
        if not text:
            return []
        lowered = text.lower()
        if _NOT_PLAIN.search(lowered) or any(token in text for token in self.special):
            return [chunk for chunk in _WHITE_SPACE.split(text) if chunk]
        return _LATIN_PIECE.findall(lowered)


class PieceCache(dict):
    """Results of ``compute`` per piece, emptied when ``limit`` is reached.

    The limit bounds a Python worker's memory however many distinct pieces
    the corpus has; a forgotten piece is only computed again.
    """

    def __init__(self, compute: Callable[[str], object], limit: int = 600_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, piece: str):
        result = self.compute(piece)
        if len(piece) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = result
        return result
