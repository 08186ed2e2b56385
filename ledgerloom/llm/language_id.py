"""Language identification with a convolutional network over bytes.

Filters of two, three and four bytes slide over a window of text, each keeps
its strongest response in the window, and a softmax over these responses
gives the languages' probabilities.  The network is trained in numpy on the
driver from a bounded sample of labelled texts.  It then reads every whole
text in windows of fixed length and averages over them.

A filter's response is a sum of one number per byte, so all filters are
applied by looking up byte pairs in tables made once per worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.sources.tables import read_table

WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 256
#: Windows that are convolved at once, which keeps the responses in the processor's cache.
WINDOWS_AT_ONCE = 64
UNDETERMINED = "und"


class Network(NamedTuple):
    """Weights: per width (width, 256, filters), then the softmax layer."""

    languages: tuple[str, ...]
    filters: tuple[np.ndarray, ...]
    bias: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def windows(text: str) -> np.ndarray:
    """A text's bytes in rows of ``WINDOW``, the last one filled up with spaces."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return np.concatenate([data, np.full(-len(data) % WINDOW, 32, np.uint8)]).reshape(-1, WINDOW)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 6, rate: float = 0.004, seed: int = 5) -> Network:
    """Fit a network to texts, of which each window is an example, with Adam."""
    languages = tuple(sorted(set(labels)))
    rows = [windows(text) for text in texts]
    examples = np.concatenate(rows)
    wanted = np.repeat([languages.index(label) for label in labels], [len(part) for part in rows])
    random = np.random.default_rng(seed)
    total = FILTERS * len(WIDTHS)
    weights = [random.normal(0, 0.1, (width, 256, FILTERS)) for width in WIDTHS]
    weights += [np.zeros(total), random.normal(0, 0.1, (total, len(languages))), np.zeros(len(languages))]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(examples))
        for start in range(0, len(order), 64):
            chosen = order[start : start + 64]
            batch = examples[chosen].astype(np.int64)
            each = np.arange(len(batch))
            responses, strongest = [], []
            for width, table in zip(WIDTHS, weights, strict=False):
                ends = WINDOW - width + 1
                response = sum(table[place][batch[:, place : place + ends]] for place in range(width))
                strongest.append(response.argmax(axis=1))
                responses.append(response.max(axis=1))
            pooled = np.concatenate(responses, axis=1) + weights[3]
            active = np.maximum(pooled, 0)
            error = softmax(active @ weights[4] + weights[5])
            error[each, wanted[chosen]] -= 1
            error /= len(batch)
            back = (error @ weights[4].T) * (pooled > 0)
            gradients = [np.zeros_like(table) for table in weights[:3]]
            gradients += [back.sum(axis=0), active.T @ error, error.sum(axis=0)]
            for number, width in enumerate(WIDTHS):
                part = back[:, number * FILTERS : (number + 1) * FILTERS]
                for place in range(width):
                    bytes_there = batch[each[:, None], strongest[number] + place]
                    np.add.at(gradients[number][place], (bytes_there, np.arange(FILTERS)), part)
            step += 1
            for weight, gradient, mean, square in zip(weights, gradients, means, squares, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Network(languages, tuple(w.astype(np.float32) for w in weights[:3]), *weights[3:])


class Reader:
    """Applies a network to whole texts."""

    def __init__(self, network: Network):
        self.network = network
        two, three, four = network.filters
        pair = lambda first, second: (first[:, None] + second[None, :]).reshape(65536, -1)
        # Responses to the first two bytes of every filter, and to what follows in the longer ones.
        self.starts = np.concatenate([pair(table[0], table[1]) for table in network.filters], axis=1)
        self.third = three[2]
        self.third_and_fourth = pair(four[2], four[3])

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities of the languages for each window."""
        pooled = []
        for start in range(0, len(rows), WINDOWS_AT_ONCE):
            part = rows[start : start + WINDOWS_AT_ONCE].astype(np.int32)
            pairs = part[:, :-1] * 256 + part[:, 1:]
            response = self.starts[pairs]
            response[:, :-1, FILTERS : 2 * FILTERS] += self.third[part[:, 2:]]
            response[:, :-2, 2 * FILTERS :] += self.third_and_fourth[pairs[:, 2:]]
            two, three, four = (response[:, : WINDOW - width + 1, n * FILTERS : (n + 1) * FILTERS] for n, width in enumerate(WIDTHS))
            pooled.append(np.concatenate([two.max(axis=1), three.max(axis=1), four.max(axis=1)], axis=1))
        active = np.maximum(np.concatenate(pooled) + self.network.bias, 0)
        return softmax(active @ self.network.weights + self.network.offsets)

    def languages(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and probability of each text, by the mean over its windows."""
        read = [place for place, text in enumerate(texts) if text and any(map(str.isalpha, text))]
        found = [(UNDETERMINED, 0.0)] * len(texts)
        for place in read:
            mean = self.chances(windows(texts[place])).mean(axis=0)
            best = int(mean.argmax())
            found[place] = (self.network.languages[best], float(min(1.0, mean[best])))
        return found


def identify(text: Column, network: Network) -> Column:
    """A struct of a text's ``language`` and the probability ``score`` given to it.

    Texts that are null or have no letter are ``und`` with a score of 0.
    """

    @F.arrow_udf("struct<language: string, score: double>")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(network)
        for batch in batches:
            found = reader.languages(batch.to_pylist())
            names, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    # Else a filter on the result would make Spark read every text twice.
    return identified.asNondeterministic()(text)


def learn_languages(labelled: DataFrame, per_language: int = 250, windows_each: int = 8) -> Network:
    """Train on documents (doc_id, text, lang) with labels.

    At most ``per_language`` texts of each language are used, chosen by a
    hash of doc_id, and from each ``windows_each`` windows spread over its
    whole length.  That bounds what the driver gathers, whatever the corpus.
    Rows whose label or text is null or blank teach nothing; if none is left,
    every text with letters is ``und``.
    """
    usable = labelled.where("lang is not null and trim(text) != ''")
    by_chance = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("place", F.row_number().over(by_chance)).where(F.col("place") <= per_language)
    ids = [row.doc_id for row in chosen.select("doc_id").collect()]
    if not ids:
        return train([" "], [UNDETERMINED])
    room = F.greatest(F.length("text") - WINDOW, F.lit(0))
    pieces = [F.substring("text", (room * n / max(1, windows_each - 1)).cast("int") + 1, F.lit(WINDOW)) for n in range(windows_each)]
    sample = usable.where(F.col("doc_id").isin(ids)).select("doc_id", "lang", F.array_distinct(F.array(*pieces)).alias("pieces"))
    examples = [(piece, row.lang) for row in sorted(sample.collect()) for piece in row.pieces]
    return train([piece for piece, _ in examples], [language for _, language in examples])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from the three quarters that are not held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out)
    network = learn_languages(documents.where(~F.col("held_out")))
    found = documents.select("doc_id", "held_out", identify(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
