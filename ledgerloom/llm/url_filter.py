"""Judging page URLs by host rules and a character language-model ratio.

Rules decide the URLs that they fit.  Those URLs then teach two Markov models
over characters, one of allowed and one of blocked URLs, and the rest is
judged by the difference of their log-likelihoods per character.  The limit
of that difference is set where it spares nearly all URLs that rules allow,
judged by URLs that the models have not seen.

URLs are folded to 32 symbols first, so a model of three-character contexts
has at most 32,768 entries whatever the corpus holds: that bounds the one
table that is broadcast.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import stage
from ledgerloom.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ``0`` stands for any digit, ``_`` for any other character and ``^`` for either end.
SYMBOLS = [*LOWER, "0", ".", "/", "-", "_", "^"]
#: Pseudo-count with which a context leans on the next shorter one.
SMOOTHING = 4.0
#: Share of rule-allowed URLs whose score must stay below the limit.
SPARED = 0.99
#: One in so many URLs that rules decide sets the limit instead of teaching the models.
HELD_OUT = 5


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, on paths that start alike."""

    verdict: str
    host: str
    path: str


HOST_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def fitting_rule(rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """The longest rule that fits columns host and path, and its verdict; null if none does.

    ``rules`` become one expression, which suits a hand-kept list.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        fits = F.concat(F.lit("."), "host").endswith("." + rule.host) & F.col("path").startswith(rule.path)
        name = F.when(fits, F.lit(rule.host + rule.path)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def folded(url: Column) -> Column:
    """A URL in ``SYMBOLS``, with end marks that give every character a context.

    All of it counts but the host's top-level domain: rules tend to name it,
    and it would otherwise settle the verdict for every host below it.
    """
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^(.*?://[^/?#]*)\.[^./?#]*", "$1")
    plain = F.translate(rest, UPPER, LOWER)
    plain = F.regexp_replace(F.regexp_replace(plain, "[0-9]", "0"), "[^a-z0./-]", "_")
    return F.concat(F.lit("^^"), plain, F.lit("^"))


def with_grams(pages: DataFrame) -> DataFrame:
    """A row per page and character, the character with the two before it."""
    grams = F.regexp_extract_all(folded(F.col("url")), F.lit("(?=(...))"), F.lit(1))
    return pages.withColumn("gram", F.explode(grams))


def gram_ratios(decided: DataFrame) -> DataFrame:
    """Log of how much likelier each character is in blocked than in allowed URLs.

    Takes rows (url, verdict) and returns one row per possible
    (gram, ratio), unseen ones included.
    """
    seen = with_grams(decided).groupBy("gram").agg(
        F.count_if(F.col("verdict") == "block").alias("block"), F.count_if(F.col("verdict") == "allow").alias("allow")
    )
    symbols = F.array(*map(F.lit, SYMBOLS))
    every = (
        decided.sparkSession.range(1)
        .select(F.explode(symbols).alias("first"))
        .select("first", F.explode(symbols).alias("second"))
        .select("first", "second", F.explode(symbols).alias("third"))
        .withColumn("gram", F.concat("first", "second", "third"))
    )
    counted = every.join(seen, "gram", "left")

    def likelihood(count: str) -> Column:
        total = lambda *by: F.sum(F.coalesce(F.col(count), F.lit(0))).over(Window.partitionBy(*by))
        chance = (total("third") + 1) / (total() + len(SYMBOLS))
        chance = (total("second", "third") + SMOOTHING * chance) / (total("second") + SMOOTHING)
        return (total("first", "second", "third") + SMOOTHING * chance) / (total("first", "second") + SMOOTHING)

    return counted.select("gram", F.log(likelihood("block") / likelihood("allow")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = HOST_RULES) -> DataFrame:
    """A verdict for each of the pages (page_id, url).

    Returns page_id, host, path, rule (null where none fits), score (above
    0: more like blocked URLs) and verdict.  Repeated rows all stay.  Where
    the pages hold no allowed or no blocked example, the models have nothing
    to tell apart and URLs without a rule are allowed.
    """
    host, path = host_and_path(F.col("url"))
    rule, ruled = fitting_rule(rules)
    # Copies of a URL are all held out or none, so that the models have not seen what sets the limit.
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"), held_out.alias("held_out"))
    split = split.select("*", rule.alias("rule"), ruled.alias("verdict"))
    taught = split.where("verdict is not null and not held_out")
    ratios = F.broadcast(stage(gram_ratios(taught), "url-model"))

    row = F.monotonically_increasing_id().alias("row")
    scored = (
        with_grams(split.select(row, "*"))
        .join(ratios, "gram")
        .groupBy("row", "page_id", "host", "path", "held_out", "rule", "verdict")
        .agg(F.avg("ratio").alias("score"))
    )
    examples = lambda verdict: F.count_if(~F.col("held_out") & (F.col("verdict") == verdict))
    both = F.when((examples("allow") > 0) & (examples("block") > 0), F.lit(0.0))
    allowed = F.percentile_approx(F.when(F.col("held_out") & (F.col("verdict") == "allow"), F.col("score")), SPARED, 10000)
    limit = scored.agg(F.greatest(allowed, both) + both).first()[0]
    suspect = F.col("score") > limit if limit is not None else F.lit(False)
    return scored.select(
        "page_id",
        "host",
        "path",
        "rule",
        "score",
        F.coalesce("verdict", F.when(suspect, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"),
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL, judged by the host rules and what they teach."""
    return judge_urls(read_table(spark, tables_dir, "pages")).drop("score")
