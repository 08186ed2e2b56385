"""Mixing document sources to target weights by Pareto order sampling.

Every source gets a target number of words.  A document's expected copies are
its source's target over the source's size; the whole part of that is taken
for certain, and the rest is its inclusion probability in a sample.  The
sample ranks documents by their random odds over their inclusion odds and
takes the lowest ranks until the source's remaining words are used up.

Finding that point needs running totals in rank order, which no task computes
over a whole source: words are summed per range of ranks, in two steps, and
only the documents of the one range where the words run out are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import stage
from ledgerloom.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Ranges per step; the last one holds about one in a million documents.
RANGES = 1000
#: Tables of a row per source are broadcast up to so many sources, about 10 MB, and joined by shuffle beyond.
BROADCAST_SOURCES = 100_000
#: Documents at most that fill what the sample leaves of a source's target.
FILLERS = 8


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def odds(chance: Column) -> Column:
    return chance / (1 - chance)


def source_targets(sizes: DataFrame, max_copies: int = 3, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Adds ``place`` and ``target`` words to rows (name, source_size), one per source.

    Sources in code point order, null last, weigh ``weights`` in turn and
    share the total size by weight.  No target exceeds ``max_copies`` times
    the source's size: what is above it goes to the others by weight.

    In order of size over weight, the sources at their limit come first, so
    running totals tell how much is left for the others per unit of weight.
    The windows hold one row per source, not per document.
    """
    everything = Window.partitionBy()
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cycle = F.array(*map(F.lit, weights))
    limit = F.col("source_size") * max_copies
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    accepted = F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))
    return (
        sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("name").asc_nulls_last())))
        .withColumn("weight", cycle[F.pmod(F.col("place") - 1, F.lit(len(weights)))])
        .withColumn("level", left / F.sum("weight").over(after))
        .withColumn("level", F.max(accepted).over(everything))
        .withColumn("target", F.least(F.coalesce(F.col("level") * F.col("weight"), limit), limit).cast("double"))
        .drop("weight", "level")
    )


def range_that_passes(ranges: DataFrame, by: str) -> DataFrame:
    """Per place, the range ``by`` in which the running size passes the budget.

    Takes (place, range, size, budget) and returns place, the range as
    ``cut`` and the ``budget`` left where it begins.  A place whose ranges
    all fit has no row.
    """
    passed = F.sum("size").over(Window.partitionBy("place").orderBy(by))
    return (
        ranges.withColumn("passed", passed)
        .where("passed > budget and passed - size <= budget and size > 0")
        .select("place", F.col(by).alias("cut"), F.expr("budget - passed + size").alias("budget"))
    )


def filling(near: Column, gap: Column) -> Column:
    """Ids of the documents that together come nearest to ``gap`` words.

    ``near`` holds (size, doc_id), largest first.  Either the largest that
    still fits is added again and again, up to ``FILLERS`` of them, or the one
    document nearest in size is taken, even if it is larger than the gap.
    """
    no_ids = F.slice(F.transform(near, lambda entry: entry.doc_id), 1, 0)

    def add(found: Column, entry: Column) -> Column:
        more = F.struct((found.left - entry["size"]).alias("left"), F.array_append(found.ids, entry.doc_id).alias("ids"))
        return F.when((entry["size"] <= found.left) & (F.size(found.ids) < FILLERS), more).otherwise(found)

    several = F.aggregate(near, F.struct(gap.alias("left"), no_ids.alias("ids")), add)
    alone = lambda entry: F.struct(F.abs(entry["size"] - gap).alias("left"), F.array(entry.doc_id).alias("ids"))
    one = F.array_min(F.transform(near, alone))
    return F.when(one.left < several.left, one.ids).otherwise(several.ids)


def mix_sources(documents: DataFrame, max_copies: int = 3, seed: int = 17, preference: str | None = None) -> DataFrame:
    """How often each of the documents (doc_id, source, text) enters the mix.

    ``preference`` names a column of positive numbers, such as a quality
    score: a document's expected copies are proportional to it within its
    source.  Without it all documents of a source have the same chance.

    Returns doc_id, source, size (words), source_size, target (the source's
    words in the mix), copies (``max_copies`` at most) and taken (size times
    copies).  Chances depend on doc_id and ``seed`` alone, so reruns agree.
    Documents without words are never taken.  The sample stops before it
    passes the target; a few more documents are added if they bring the source
    nearer to its target.
    """
    liking = F.col(preference).cast("double") if preference else F.lit(1.0)
    words = word_count(F.col("text"))
    sized = stage(documents.select("doc_id", "source", words.alias("size"), liking.alias("liking")), "mix-sizes")
    totals = sized.groupBy(F.col("source").alias("name")).agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("liking")).alias("liked_size")
    )
    sources = stage(source_targets(totals, max_copies), "mix-targets")
    # Keeps the documents of a large source spread over all tasks.
    per_source = F.broadcast if sources.count() <= BROADCAST_SOURCES else lambda table: table

    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    expected = F.when(F.col("size") > 0, F.col("liking") * F.col("target") / F.col("liked_size")).otherwise(0.0)
    rest = F.col("expected") - F.col("sure")
    # Ranks of a source spread evenly over 0 to 1 when scaled by its typical inclusion odds.
    typical = F.greatest(F.pmod(F.expr("target / greatest(source_size, 1)"), F.lit(1.0)), F.lit(1e-6))
    spread = F.col("rank") * odds(typical)
    drawn = (
        sized.join(per_source(sources), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("expected", F.least(expected, F.lit(float(max_copies))))
        .withColumn("sure", F.floor("expected"))
        .withColumn("rank", F.when(rest > 1e-9, odds(chance) / odds(rest)))
        .withColumn("fine", F.floor(spread / (1 + spread) * RANGES**2))
        .withColumn("wide", F.floor(F.col("fine") / RANGES))
    )

    per_place = Window.partitionBy("place")
    by_range = (
        drawn.groupBy("place", "wide", "target")
        .agg(F.sum("size").alias("size"), F.sum(F.col("sure") * F.col("size")).alias("sure_size"))
        .withColumn("budget", F.col("target") - F.sum("sure_size").over(per_place))
        .where("wide is not null")
    )
    in_wide = drawn.join(per_source(range_that_passes(by_range, "wide")), "place").where("wide = cut").drop("cut")
    by_range = in_wide.groupBy("place", "fine", "budget").agg(F.sum("size").alias("size"))
    in_fine = in_wide.drop("budget").join(per_source(range_that_passes(by_range, "fine")), "place").where("fine = cut")
    passed = F.sum("size").over(per_place.orderBy("rank", "doc_id"))
    stops = (
        in_fine.withColumn("passed", passed)
        .where("passed > budget")
        .groupBy("place")
        .agg(F.min(F.struct("rank", "doc_id", F.expr("budget - passed + size").alias("gap"))).alias("stop"))
    )

    sampled = F.col("rank").isNotNull() & (
        F.col("stop").isNull() | (F.struct("rank", "doc_id") < F.struct("stop.rank", "stop.doc_id"))
    )
    decided = drawn.join(per_source(stops), "place", "left").withColumn("sampled", sampled)
    miss = F.abs(F.col("size") - F.col("stop.gap"))
    fillers = (
        decided.where(~F.col("sampled") & F.col("rank").isNotNull() & (miss < F.col("stop.gap")))
        .groupBy("place", F.col("stop.gap").alias("gap"), "size")
        .agg(F.min("doc_id").alias("doc_id"))
        .where("doc_id is not null")
        # One document of each size, so a source's list is no longer than its sizes are many.
        .groupBy("place", "gap")
        .agg(F.sort_array(F.collect_list(F.struct("size", "doc_id")), asc=False).alias("near"))
        .select("place", filling(F.col("near"), F.col("gap")).alias("fillers"))
    )
    fills = F.coalesce(F.array_contains("fillers", F.col("doc_id")), F.lit(False))
    copies = F.col("sure") + (F.col("sampled") | fills).cast("long")
    return (
        decided.join(per_source(fillers), "place", "left")
        .withColumn("copies", copies)
        .select("doc_id", "source", "size", "source_size", "target", "copies", F.expr("copies * size").alias("taken"))
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each of them."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
