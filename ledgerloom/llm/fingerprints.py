"""Document fingerprints from prefix polynomial hashes.

Modular prefix sums of a text's code points, weighted with powers of a base,
give the hash of any of its spans from two array entries.  Equal spans have
equal hashes wherever they stand, so one pass answers any question of span
equality, and binary search finds how far two texts agree from given places.

A fingerprint holds the text's length, its whole hash and the smallest hashes
of its spans of fixed length.  Those smallest hashes are a random sample of
the text's spans, the same for every text that has them, and so tell how much
two texts share without the texts.

Short texts have few spans, and an edit may touch all of them.  Their
fingerprints hold samples of shorter spans too, and two short texts are
compared by the spans that suit the shorter one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PRIME = (1 << 31) - 1
#: Two bases make the chance that unequal spans agree about 2 to the -60.
BASES = (1_103_515_245, 214_748_357)
#: Code points per sampled span, and spans per fingerprint.
SPAN = 16
SAMPLE = 32
#: Texts of fewer code points also have samples of shorter spans.
SHORT = 64
#: Lengths of those spans, each with the least length of the texts that it suits.
SHORT_SPANS = ((4, 16), (2, 4), (1, 0))


def modulo(values: np.ndarray) -> np.ndarray:
    """Remainders by ``PRIME`` of 64-bit values, without a division."""
    values = (values & PRIME) + (values >> 31)
    values = (values & PRIME) + (values >> 31)
    return np.where(values >= PRIME, values - PRIME, values)


class Powers:
    """Powers of a base, as many as the longest text so far needed."""

    def __init__(self, base: int):
        self.base = base
        self.values = np.ones(1, np.int64)

    def upto(self, count: int) -> np.ndarray:
        while len(self.values) < count:
            step = pow(self.base, len(self.values), PRIME)
            self.values = np.concatenate([self.values, modulo(self.values * step)])
        return self.values[:count]


POWERS = [(Powers(base), Powers(pow(base, -1, PRIME))) for base in BASES]


class PrefixHashes:
    """Answers questions about the spans of one text."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
        self.length = len(codes)
        self.prefixes = []
        for rising, _ in POWERS:
            prefix = np.zeros(self.length + 1, np.int64)
            np.cumsum(modulo(codes * rising.upto(self.length)), out=prefix[1:])
            self.prefixes.append(modulo(prefix))

    def spans(self, length: int) -> np.ndarray:
        """Hashes of all spans of one length, by start."""
        starts = self.length - length + 1
        parts = []
        for prefix, (_, falling) in zip(self.prefixes, POWERS, strict=True):
            parts.append(modulo((prefix[length:] - prefix[:starts] + PRIME) * falling.upto(starts)))
        return (parts[0] << 31) | parts[1]

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """The hash of one span."""
        return tuple(
            (int(prefix[end]) - int(prefix[start])) * int(falling.upto(start + 1)[start]) % PRIME
            for prefix, (_, falling) in zip(self.prefixes, POWERS, strict=True)
        )


def common_extension(one: PrefixHashes, other: PrefixHashes, start: int = 0, other_start: int = 0) -> int:
    """Code points on which two texts agree from the given places on."""
    low, high = 0, min(one.length - start, other.length - other_start)
    while low < high:
        middle = (low + high + 1) // 2
        if one.span(start, start + middle) == other.span(other_start, other_start + middle):
            low = middle
        else:
            high = middle - 1
    return low


def scattered(hashes: np.ndarray) -> np.ndarray:
    """Hashes spread over 64 bits, so that the smallest are a random choice."""
    mixed = hashes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def smallest(hashes: np.ndarray, count: int) -> np.ndarray:
    """The smallest distinct values, in order."""
    if len(hashes) > 8 * count:
        likely = np.unique(hashes[hashes < np.uint64(4 * count * ((1 << 64) // len(hashes)))])
        if len(likely) >= count:
            return likely[:count]
    return np.unique(hashes)[:count]


def describe(hashes: PrefixHashes) -> str:
    """The fingerprint: length, whole hash and sampled spans of each length, in hex."""
    whole = hashes.span(0, hashes.length)
    lengths = [SPAN, *(length for length, _ in SHORT_SPANS)] if hashes.length < SHORT else [SPAN]
    samples = [smallest(scattered(hashes.spans(min(length, hashes.length))), SAMPLE) if hashes.length else [] for length in lengths]
    sampled = ".".join("".join(f"{int(value):016x}" for value in sample) for sample in samples)
    return f"{hashes.length:x}.{whole[0]:08x}{whole[1]:08x}.{sampled}"


def likeness(one: str, other: str) -> float:
    """Share of the spans of two fingerprinted texts that both have; 1 if they are equal."""
    if one == other:
        return 1.0
    prints = [one.split("."), other.split(".")]
    shorter, longer = sorted(int(parts[0], 16) for parts in prints)
    place = 2
    if longer < SHORT:
        place += next(order for order, (_, least) in enumerate(SHORT_SPANS, 1) if shorter >= least)
    samples = [{parts[place][at : at + 16] for at in range(0, len(parts[place]), 16)} for parts in prints]
    lowest = sorted(samples[0] | samples[1])[:SAMPLE]
    return sum(value in samples[0] and value in samples[1] for value in lowest) / len(lowest)


def fingerprint_versions(text: Column, edited: Column, other: Column) -> Column:
    """Fingerprints of a text and its edited version, and what they share.

    Returns a struct of ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_other`` (likeness to the edited version's and
    the other text's fingerprint) and ``unchanged`` (code points before the
    first edit).  Null texts are empty; two empty texts are alike.
    """
    fields = [
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_other", pa.float64()),
        ("unchanged", pa.int64()),
    ]

    @F.arrow_udf(
        "struct<fingerprint: string, edited_fingerprint: string, near_edited: double, near_other: double, unchanged: long>"
    )
    def compared(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for texts in zip(*batch, strict=True):
                own, changed, another = (PrefixHashes(text.as_py() or "") for text in texts)
                prints = [describe(hashes) for hashes in (own, changed, another)]
                near = [likeness(prints[0], other) for other in prints[1:]]
                rows.append((*prints[:2], *near, common_extension(own, changed)))
            columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
            yield pa.StructArray.from_arrays(
                [pa.array(column, kind) for column, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields]
            )

    return compared(text, edited, other)
