"""Finding secrets in text by patterns and by tests of randomness.

Three patterns name secrets by their form: assignments to names such as
``password``, cloud access keys and long runs of hex digits.  Keys of other
forms give themselves away by looking random.  For every long unbroken run of
letters and digits the alphabet of its encoding is inferred, and a battery of
tests asks whether the run looks uniformly drawn from it: a chi-squared test
of the symbols' frequencies, a runs test and a serial correlation test.

Ordinary text rarely passes, and the longer a run the more rarely.  That
chance is the p-value of a find, and the finds of a document are accepted
together under a false discovery rate, so a text with many long runs needs
stronger evidence for each.

Words and numbers run together, such as names with a year, look even enough
for the small alphabets of one letter case.  There a run must also be much
less likely as words and numbers than as uniform draws.

A path or a URL joins keys with words.  Where a run does not look random as a
whole, its parts between words and between separators are tested as well.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from itertools import takewhile
from math import erfc, log2, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN_CHARS = 12
# Shorter matches fail, and no longer one can begin inside them.
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")
SHORTEST = 20
CANDIDATE = re.compile(f"[A-Za-z0-9+/_-]{{{SHORTEST},}}")

#: Whole words and numbers of a path, with the separators beside them.
WORDS = re.compile("[+/_-]?(?<![A-Za-z0-9])(?:[A-Za-z][a-z]{2,}|[A-Z]{3,}|[0-9]{3,})(?![A-Za-z0-9])[+/_-]?")
#: Separators of either encoding, and of both.
SEPARATORS = (re.compile("[+/]+"), re.compile("[_-]+"), re.compile("[+/_-]+"))
#: Encodings, narrowest first.
ENCODINGS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
)
#: Encodings in one letter case that words and numbers may pass for.
ONE_CASE = (
    "abcdefghijklmnopqrstuvwxyz234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
)
#: How often each letter from a to z stands in 1000 letters of English, German, French and Spanish.
LETTERS = (87, 14, 34, 47, 144, 14, 17, 30, 68, 4, 6, 45, 28, 76, 61, 19, 6, 66, 74, 68, 40, 12, 11, 4, 8, 5)
#: Chance that a symbol of words and numbers is of another class (small, capital, digit, separator), for each class.
CHANGE = 0.05
#: A run fails the battery if its smallest p-value, times the tests, is below this.
RANDOM_ENOUGH = 0.01
#: Bits that a symbol of names, words and numbers carries at most.
ORDINARY_BITS = 3.5
FALSE_DISCOVERY_RATE = 0.01


class Span(NamedTuple):
    """A find, in code points; ``end`` is exclusive."""

    start: int
    end: int
    kind: str


def battery(values: np.ndarray, size: int) -> float:
    """How well symbols 0 to ``size`` - 1 agree with uniform draws, as a p-value."""
    count = len(values)
    chi = float(((np.bincount(values, minlength=size) - count / size) ** 2).sum() * size / count)
    # Wilson and Hilferty's normal form of the chi-squared distribution.
    spread = 2 / (9 * (size - 1))
    uneven = erfc(((chi / (size - 1)) ** (1 / 3) - 1 + spread) / sqrt(2 * spread)) / 2

    upper = values >= size // 2
    above = int(upper.sum())
    below = count - above
    if not above or not below:
        return 0.0
    expected = 1 + 2 * above * below / count
    variance = (expected - 1) * (expected - 2) / (count - 1)
    runs = 1 + int((upper[1:] != upper[:-1]).sum())
    runs_p = erfc(abs(runs - expected) / sqrt(2 * variance)) if variance > 0 else 0.0

    centred = values - values.mean()
    power = float((centred**2).sum())
    serial = float((centred[1:] * centred[:-1]).sum()) / power if power else 1.0
    serial_p = erfc(abs(serial + 1 / count) * sqrt(count) / sqrt(2))
    return min(1.0, 3 * min(uneven, runs_p, serial_p))


def symbol_class(symbol: str) -> tuple[int, float]:
    """The class of a symbol, and its chance among the class in words and numbers."""
    if symbol.isdigit():
        return 0, 1 / 10
    if symbol.isalpha():
        return 1 + symbol.isupper(), LETTERS[ord(symbol.lower()) - ord("a")] / sum(LETTERS)
    return 3, 1 / 4


CLASSES = {symbol: symbol_class(symbol) for symbol in "".join(ENCODINGS)}


def chance_as_words(run: str, size: int) -> float:
    """How likely the run is as words and numbers, relative to uniform draws from ``size`` symbols.

    Words and numbers have a ratio of r or less with a chance of r at most.
    """
    bits, last = 0.0, None
    for symbol in run:
        kind, share = CLASSES[symbol]
        bits += log2(share * size * (1 / 4 if last is None else CHANGE if kind != last else 1 - 3 * CHANGE))
        last = kind
    return 2.0 ** min(0.0, bits)


def looks_drawn(run: str, alphabet: str) -> bool:
    """Whether the run is of the alphabet and passes the battery."""
    if set(run) - set(alphabet):
        return False
    return battery(np.array([alphabet.index(symbol) for symbol in run]), len(alphabet)) >= RANDOM_ENOUGH


def chance_if_ordinary(run: str) -> float:
    """Bound on the chance that ordinary text looks as random as this run; 1 if it fails the battery."""
    if not (re.search("[0-9]", run) and re.search("[A-Za-z]", run)):
        return 1.0
    alphabet = next((symbols for symbols in ENCODINGS if not set(run) - set(symbols)), None)
    if alphabet and looks_drawn(run, alphabet):
        return 2.0 ** (-len(run) * max(0.0, log2(len(alphabet)) - ORDINARY_BITS))
    return min((chance_as_words(run, len(symbols)) for symbols in ONE_CASE if looks_drawn(run, symbols)), default=1.0)


def parts(text: str, start: int, end: int, cut: re.Pattern) -> Iterator[tuple[int, int]]:
    """Places between cuts that are long enough for a key."""
    for match in cut.finditer(text, start, end):
        if match.start() - start >= SHORTEST:
            yield start, match.start()
        start = match.end()
    if end - start >= SHORTEST:
        yield start, end


def chance_of_part(part: str) -> float:
    """As ``chance_if_ordinary``, for parts, which may be names joined by separators."""
    chance = chance_if_ordinary(part)
    if chance == 1:
        return 1.0
    return max(chance, chance_as_words(part, min(len(symbols) for symbols in (*ENCODINGS, *ONE_CASE) if not set(part) - set(symbols))))


def random_parts(run: str) -> list[tuple[float, int, int]]:
    """Parts of a run that look random, without overlaps, each with its chance if ordinary.

    What stands between words may be a key with separators of its own.  If it
    does not look random, it is cut at separators, and of parts that overlap
    the least ordinary one is taken.  Chances are multiplied by the number of
    parts tested.
    """
    tests, found = 0, []
    for start, end in parts(run, 0, len(run), WORDS):
        places = {(start, end)}
        tested = [(chance_of_part(run[start:end]), start, end)]
        if tested[0][0] == 1:
            places |= {place for cut in SEPARATORS for place in parts(run, start, end, cut)}
            tested = sorted((chance_of_part(run[low:high]), low, high) for low, high in places)
        tests += len(places)
        covered = bytearray(end - start)
        for chance, low, high in tested:
            if chance < 1 and not any(covered[low - start : high - start]):
                covered[low - start : high - start] = b"x" * (high - low)
                found.append((chance, low, high))
    return [(min(1.0, chance * tests), start, end) for chance, start, end in found]


def between(start: int, end: int, known: deque[Span]) -> list[tuple[int, int]]:
    """The stretches of a run that known finds leave, if long enough for a key.

    Takes finds in order and drops those before the run.
    """
    while known and known[0].end <= start:
        known.popleft()
    left = []
    for span in takewhile(lambda span: span.start < end, known):
        left.append((start, span.start))
        start = max(start, span.end)
    return [(low, high) for low, high in [*left, (start, end)] if high - low >= SHORTEST]


def random_runs(text: str, known: list[Span]) -> list[Span]:
    """Runs and parts of runs that look random, under the false discovery rate (Benjamini-Hochberg).

    None overlaps the known finds; what these leave of a run is tested by itself.
    Runs with known finds count as accepted.
    """
    ahead = deque(sorted(known))
    runs: list[tuple[float, int, int]] = []
    covered = 0
    for match in CANDIDATE.finditer(text):
        stretches = between(*match.span(), ahead)
        if stretches != [match.span()]:
            covered += 1
        for start, end in stretches:
            chance = chance_if_ordinary(text[start:end])
            found = random_parts(text[start:end]) if chance == 1 else []
            runs += [(part, start + low, start + high) for part, low, high in found] or [(chance, start, end)]
    runs.sort()
    accepted = 0
    for place, (chance, _, _) in enumerate(runs, 1):
        if chance <= FALSE_DISCOVERY_RATE * (covered + place) / (covered + len(runs)):
            accepted = place
    return [Span(start, end, "random") for _, start, end in runs[:accepted]]


def find_secrets(text: str | None) -> list[Span]:
    """All finds of a whole text by start, then kind as in ``KINDS``.

    Finds of a kind never overlap; those of different kinds may, but random
    runs are only reported outside of the patterns' finds.
    """
    if not text:
        return []
    spans = [Span(*match.span(), "hex") for match in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [Span(*match.span(), "access") for match in ACCESS.finditer(text)]
    lowered = text.lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        spans += [Span(*match.span(), "assign") for match in ASSIGN.finditer(text) if len(match[2]) >= ASSIGN_CHARS]
    spans += random_runs(text, spans)
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def secrets(text: Column) -> Column:
    """The finds of a text as an array of (start, end, kind), empty for null."""

    @F.arrow_udf("array<struct<start: long, end: long, kind: string>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            yield pa.array([[span._asdict() for span in find_secrets(value.as_py())] for value in batch], kind)

    return found(text)


def mask(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with every find, overlapping ones together, replaced by ``mark``."""
    if text is None:
        return None
    kept, end = [], 0
    for span in find_secrets(text):
        if span.start >= end:
            kept += [text[end : span.start], mark]
        end = max(end, span.end)
    return "".join([*kept, text[end:]])


def masked(text: Column) -> Column:
    """The text without its secrets; null stays null."""

    @F.arrow_udf("string")
    def without(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([mask(value.as_py()) for value in batch], pa.string())

    return without(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    documents = read_table(spark, tables_dir, "documents")
    named = lambda spans: F.array_join(
        F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ","
    )
    of_kind = lambda kind: F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = F.filter("found", lambda span: span["kind"] != "random")
    return documents.select("doc_id", secrets(F.col("text")).alias("found")).select(
        "doc_id",
        *map(of_kind, KINDS[:3]),
        F.sha2(named(by_pattern), 256).alias("base_sha256"),
        named(F.col("found")).alias("spans"),
    )
