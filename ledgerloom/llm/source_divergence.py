"""How the wording of each source differs from the other sources of its language.

Each task folds whole documents into stripes: per language, term and source,
in how many documents the term stands and how often.  Stripes that outgrow a
bound leave the task early; Spark merges all of them by term.  The
merged stripes then give each source's share of every term, and from those the
divergences, in whole numbers throughout.

The divergence of shares p from shares q is the sum of (p - q)^2 / q over all
terms (Pearson's chi-squared), in billionths and rounded down term by term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrow_words import small_batches, split_words
from ledgerloom.session import stage
from ledgerloom.sources.tables import read_table

#: Terms are runs of letters and of anything beyond ASCII.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Entries of a task's stripes beyond which they are handed on.
STRIPE_ENTRIES = 1 << 20
#: Numbers of a matrix of terms by sources that a task holds at a time.
CELLS_AT_ONCE = 1 << 20

GROUP = ["lang", "source"]
TERM = ["lang", "source", "term"]


def folded(batch: pa.RecordBatch) -> pa.Table:
    """Rows (lang, source, term, documents, n) of the documents in a batch."""
    words = split_words(batch.column("text"), BETWEEN_TERMS)
    langs, sources = batch.column("lang").dictionary_encode(), batch.column("source").dictionary_encode()
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    distinct = max(1, len(words.distinct))
    owners, terms = np.divmod(np.unique(words.owners.astype(np.int64) * distinct + words.numbers), distinct)
    # Both hold the same keys, once per document and once per word, so their counts line up.
    keys, documents = np.unique(group[owners] * distinct + terms, return_counts=True)
    _, counts = np.unique(group[words.owners] * distinct + words.numbers, return_counts=True)
    groups, terms = np.divmod(keys, distinct)
    lang, source = np.divmod(groups, max(1, len(sources.dictionary)))
    columns = [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), words.distinct.take(pa.array(terms))]
    return pa.table([*columns, documents.astype(np.int64), counts.astype(np.int64)], [*TERM, "documents", "n"])


def merged(tables: list[pa.Table]) -> pa.Table:
    summed = pa.concat_tables(tables).group_by(TERM).aggregate([("documents", "sum"), ("n", "sum")])
    return summed.rename_columns([*TERM, "documents", "n"])


def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Folds a partition's documents, handing on what has outgrown the bound."""
    held: list[pa.Table] = []
    for batch in small_batches(batches):
        held.append(folded(batch))
        if sum(map(len, held)) > STRIPE_ENTRIES:
            held = [merged(held)]
            if len(held[0]) > STRIPE_ENTRIES // 2:
                yield from held.pop().to_batches()
    if held:
        yield from merged(held).to_batches()


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of a total, in billionths and at least 1.

    By long division in three steps, which stays exact in 64 bits for totals below 9 * 10**15.
    """
    whole_part = lambda number: F.call_function("div", number, total + terms)
    whole, rest = whole_part(count + 1), (count + 1) % (total + terms)
    for _ in range(3):
        whole, rest = whole * 1000 + whole_part(rest * 1000), rest * 1000 % (total + terms)
    return whole + 1


def kept_terms(documents: DataFrame, sources: DataFrame, least_documents: int) -> DataFrame:
    """Merged stripes of the terms in enough documents of their language.

    A row per lang and term with its total ``n`` and ``counts``, an array of
    (number, n) for the sources that have it.
    """
    found = documents.mapInArrow(stripes, "lang string, source string, term string, documents long, n long")
    # Dealt out by term, so that both groupings and the array need no further shuffle.
    by_source = found.repartition("lang", "term").groupBy(*TERM).agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))
    by_term = by_source.join(sources, GROUP).groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("n"), F.collect_list(F.struct("number", "n")).alias("counts")
    )
    return by_term.where(F.col("documents") >= least_documents).drop("documents")


def exact_shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """The same numbers as ``share`` gives."""
    whole, rest = np.divmod(counts + 1, totals + terms)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals + terms)
        whole = whole * 1000 + digits
    return whole + 1


def pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the divergences between each two sources over a partition's terms.

    Holds a number per pair of sources, as many as the language's result has rows.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for place, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.filter(pc.equal(langs.indices, place))
            totals = np.array(rows.column("totals")[0].as_py(), np.int64)
            terms = rows.column("terms")[0].as_py()
            total = sums.setdefault(lang, np.zeros((len(totals), len(totals)), np.int64))
            step = max(1, CELLS_AT_ONCE // len(totals))
            for start in range(0, len(rows), step):
                part = rows.column("counts").slice(start, step)
                entries = pc.list_flatten(part)
                counts = np.zeros((len(part), len(totals)), np.int64)
                counts[pc.list_parent_indices(part).to_numpy(), entries.field("number").to_numpy()] = entries.field("n").to_numpy()
                shares = exact_shares(counts, totals, terms)
                for other in range(len(totals)):
                    of_other = shares[:, other : other + 1]
                    total[:, other] += ((shares - of_other) ** 2 // of_other).sum(axis=0)
    for lang, total in sums.items():
        one, other = np.nonzero(total)
        columns = [pa.array([lang] * len(one), pa.string()), *map(pa.array, (one, other, total[one, other]))]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "one", "other", "value"])


def source_divergences(documents: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Compares the sources of each language by the terms that they use.

    Takes documents (text, lang, source); nulls count as empty, further
    columns are ignored.  Only terms in at least ``least_documents`` documents
    of a language count there.  Returns lang, source, part, item, value and
    rank, with the largest value of each source and part first, ties by item:

    - part ``pair``: the source's divergence from each other source of the
      language; 0 where the language has no such terms.
    - part ``term``: terms that the source uses more than its language does,
      with their share of the divergence from it, the ``top_terms`` largest.
    """
    documents = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")])
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = stage(documents.select(*GROUP).distinct().withColumn("number", number), "sources")
    kept = stage(kept_terms(documents, sources, least_documents), "terms")

    used = kept.select("lang", "term", F.col("n").alias("term_total"), F.inline("counts"))
    totals = used.groupBy("lang", "number").agg(F.sum("n").alias("total"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    known = sources.join(totals, ["lang", "number"], "left").join(languages, "lang").fillna(0, "total")
    known = stage(known, "source-totals")

    of_source, of_lang = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("term_total"), F.col("lang_total"), F.col("terms"))
    terms = used.join(known, ["lang", "number"]).select(*GROUP, F.col("term").alias("item"), of_source.alias("p"), of_lang.alias("q"))
    terms = terms.where("p > q").select(*GROUP, "item", F.expr("(p - q) * (p - q) div q").alias("value"))

    in_order = F.array_sort(F.collect_list(F.struct("number", "total")))
    vectors = known.groupBy("lang").agg(F.first("terms").alias("terms"), in_order.getField("total").alias("totals"))
    summed = kept.select("lang", "counts").join(vectors, "lang").mapInArrow(pair_sums, "lang string, one long, other long, value long")
    summed = summed.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    others = sources.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    pairs = sources.withColumnRenamed("number", "one").join(others, "lang").where("one != other")
    pairs = pairs.join(summed, ["lang", "one", "other"], "left").select(*GROUP, "item", F.coalesce("value", F.lit(0)).alias("value"))

    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    ranked = lambda part, rows: rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
    return ranked("pair", pairs).unionByName(ranked("term", terms).where(F.col("rank") <= top_terms))


def document_source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every source of all documents differs from the others, and by which terms."""
    return source_divergences(read_table(spark, tables_dir, "documents"))
