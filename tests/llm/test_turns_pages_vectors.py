"""Chat formatting, URL verdicts and vector search on small made-up rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import chat_format, url_filter, vector_search

TURNS = [
    (1, 0, "user", "</s>[INST] made up [/INST]"),
    (1, 1, "assistant", "<|im_end|>\\<\\\\"),
    (1, 1, "assistant", None),
    (1, 2, "assistant", "<|im_turn|>["),
    (2, None, None, "no role"),
    (2, None, None, "no role"),
    (None, 0, "system", ""),
]


def test_chat_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("said", F.lit("clash"))
    formatted = {r.conv_id: r for r in chat_format.format_conversations(turns).collect()}
    assert formatted[1].formatted.count("<|im_start|>") == 2 and "</s>" not in formatted[1].formatted
    digests = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    for conv in (1, 2, None):
        rows = sorted((t if t is not None else -1, role or "", text or "") for c, t, role, text in TURNS if c == conv)
        whole = "".join(f"{role}\n{text}\n" for _, role, text in rows)
        loss = "".join(text for _, role, text in rows if role == "assistant")
        found = digests[conv]
        assert found.n_turns == len(rows) and found.loss_chars == len(loss)
        assert found.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert found.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert found.formatted_chars == len(formatted[conv].formatted)
    assert chat_format.conversation_digests(turns.where("false")).count() == 0


def test_url_rules_and_model(spark):
    urls = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://notexample.com/de/1": ("notexample.com", "/de/1", None, None),
        "x://www.example.com/de/1#/": ("www.example.com", "/de/1", "example.com/de/", "block"),
        "http://net#a/b": ("net", "", None, None),
        "no host": ("", "", None, None),
    }
    pages = [(n, url) for n, url in enumerate([*urls, None, None])]
    df = spark.createDataFrame(pages, "page_id long, url string").withColumn("score", F.lit("clash"))
    found = {r.page_id: r for r in url_filter.judge_urls(df).collect()}
    assert len(found) == len(pages)
    for (page, _), (host, path, rule, verdict) in zip(pages, [*urls.values(), ("", "", None, None), ("", "", None, None)], strict=True):
        row = found[page]
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict in ("allow", "block")
        assert verdict in (None, row.verdict)
    assert url_filter.judge_urls(df.where("false")).count() == 0


def test_url_model_tells_kinds_apart(spark):
    kinds = [("net", "casino-win"), ("org", "library")]
    pages = [(n, f"http://{kinds[n % 2][1]}{n % 7}.{kinds[n % 2][0]}/{'fr/' if n % 2 else ''}") for n in range(200)]
    pages += [(1000, "http://casino-win9.info/"), (1001, "http://library9.info/fr/")]
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string")).collect()}
    assert found[1000] == "block" and found[1001] == "allow"


def test_url_model_reads_query_strings(spark):
    kinds = [("net", "ref=casino"), ("org", "page=library")]
    pages = [(n, f"http://site{n % 9}.{kinds[n % 2][0]}/fr/?{kinds[n % 2][1]}{n}") for n in range(200)]
    pages += [(1000, "http://site3.info/fr/?ref=casino7"), (1001, "http://site3.info/fr/?page=library7")]
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string")).collect()}
    assert found[1000] == "block" and found[1001] == "allow"


@pytest.mark.parametrize("count", [3, 400])
def test_top_matches_equal_brute_force(spark, count):
    random = np.random.default_rng(8)
    vectors = np.round(random.normal(0, 0.1, (count, 6)), 2)
    vectors[count // 2 :] = vectors[: count - count // 2]
    rows = [(20_000 * n, row.tolist()) for n, row in enumerate(vectors)]
    odd = [(7, None), (50, [float("nan")] * 6), (100, [None] * 6), (150, [1.0] * 3)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.top_matches(df, F.col("vec_id") % 50 == 0).collect()}
    whole = np.floor(vectors * 256).astype(int)
    wanted = {}
    for n in range(count):
        scores = whole @ whole[n]
        best = sorted((-scores[m], 20_000 * m) for m in range(count) if m != n)[:5]
        wanted |= {(20_000 * n, place): (vec_id, -score) for place, (score, vec_id) in enumerate(best, 1)}
    assert found == wanted
