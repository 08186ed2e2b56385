"""Corpus operators on small documents, against brute force and exact round trips.

All texts, credentials and tokens here are made up for the tests.
"""

import base64
import hashlib
import os
import random
import string

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import bpe, fingerprints, language_id, mixing, near_duplicates, secret_scan, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size string, component string"
ODD_TEXTS = [None, "", "   \n\t", "one", "!!! ...", "a" * 3000, "é ß 字 𝒳 <|endoftext|> x\x1cy", "It's 12 o'clock, isn't it"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark, texts, source=lambda n: "web", lang=lambda n: None):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(n, text, lang(n), source(n), 0, "x", "y", "z") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_tokens_equal_the_library(spark, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    random.seed(3)
    letters = "abcdeThE'tsre .,!\n\x1c\x85ΣİJ̌éÅ½²字𝒳12_"
    texts = ODD_TEXTS + ["".join(random.choices(letters, k=60)) for _ in range(200)]
    found = documents(spark, texts).select(
        "text", bpe.encode_and_decode(F.col("text"), tokenizer).alias("b"), token_counts.count_tokens(F.col("text"), tokenizer).alias("n")
    )
    for row in found.collect():
        wanted = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.b.ids == wanted and row.n == len(wanted)
        assert row.b.decoded == library.decode(wanted, skip_special_tokens=False)


def test_encoded_texts_are_handed_over_in_lots(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "TEXTS_AT_ONCE", 2)
    texts = documents(spark, ODD_TEXTS[:7]).coalesce(1)
    found = texts.select("text", bpe.encode_and_decode(F.col("text"), tokenizer).alias("b")).collect()
    encoder = bpe.load(tokenizer)
    assert [(row.text, row.b.ids) for row in found] == [(text, encoder.encode(text).tolist()) for text in ODD_TEXTS[:7]]


def brute_force_groups(texts, words):
    sets = []
    for text in texts:
        parts = (text or "").encode().lower().split()
        sets.append({tuple(parts[n : n + words]) for n in range(max(1, len(parts) - words + 1))} if parts else set())
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            shared = len(one & sets[b])
            if shared and 100 * shared >= 80 * len(one | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(len(s), g, g == n) for n, (s, g) in enumerate(zip(sets, group, strict=True))]


def test_near_duplicates_equal_brute_force(spark):
    random.seed(4)
    word = lambda: "".join(random.choices("abcdefgh", k=5))
    base = [word() for _ in range(120)]
    texts = ODD_TEXTS + [" ".join(base)] * 5 + [" ".join(base).upper()]
    for changes in range(40):
        copy = list(base)
        for _ in range(changes % 6):
            copy[random.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(50)) for _ in range(20)]
    found = near_duplicates.near_duplicates(documents(spark, texts), words=4).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in found] == brute_force_groups(texts, 4)


def test_blocks_of_a_bucket_find_every_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    random.seed(9)
    base = [str(random.randrange(10**6)) for _ in range(200)]
    texts = []
    for n in range(40):
        copy = list(base)
        for place in random.sample(range(200), n % 14):
            copy[place] = f"new{n}"
        texts.append(" ".join(copy))
    described = documents(spark, texts).select("doc_id", "text", near_duplicates.sketch(F.col("text"), 4).alias("s"))
    described = described.select(F.col("doc_id").alias("id"), "text", "s.*")
    component = F.when(F.col("id") < 15, F.lit(0)).otherwise(F.col("id"))
    bucket = described.select("id", F.lit(1).alias("bucket"), component.alias("component"))
    links = near_duplicates.links_across(bucket, described, 4, 0.8, 1e-4).collect()
    part = lambda n: 0 if n < 15 else n
    sets = [{tuple(text.split()[n : n + 4]) for n in range(197)} for text in texts]
    alike = lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    wanted = {frozenset((part(a), part(b))) for a in range(40) for b in range(a) if part(a) != part(b) and alike(a, b)}
    assert wanted and all(alike(a, b) for a, b in links)
    assert {frozenset((part(a), part(b))) for a, b in links} == wanted


def test_signatures_keep_similar_pairs():
    least = near_duplicates.least_matches(0.8, 1e-4)
    assert all(0 < few < near_duplicates.BATCH * (n + 1) for n, few in enumerate(least))


def test_fingerprints_answer_span_questions():
    random.seed(5)
    text = "".join(random.choices("ab", k=300))
    hashes = fingerprints.PrefixHashes(text)
    for _ in range(300):
        a, b, length = random.randrange(200), random.randrange(200), random.randrange(1, 12)
        assert (hashes.span(a, a + length) == hashes.span(b, b + length)) == (text[a : a + length] == text[b : b + length])
        agree = next((n for n in range(300 - max(a, b)) if text[a + n] != text[b + n]), 300 - max(a, b))
        assert fingerprints.common_extension(hashes, hashes, a, b) == agree


def test_fingerprint_likeness(spark):
    text = " ".join(str(n * 7919) for n in range(300))
    pairs = [(text, text, "else"), (text, text[:900] + "new", "x" * 50), (None, "", "a"), ("", "a", None), ("a" * 99, "a" * 98, "b")]
    df = spark.createDataFrame(pairs, "text string, edited string, other string")
    rows = [r[0] for r in df.select(fingerprints.fingerprint_versions(F.col("text"), F.col("edited"), F.col("other"))).collect()]
    assert rows[0].near_edited == 1 and rows[0].fingerprint == rows[0].edited_fingerprint and rows[0].near_other == 0
    assert 0.2 < rows[1].near_edited < 0.9 and rows[1].unchanged == 900
    assert rows[2].near_edited == 1 and rows[2].near_other == 0
    assert rows[3].near_edited == 0 and rows[3].near_other == 1
    assert rows[4].fingerprint != rows[4].edited_fingerprint


def test_secrets(spark):
    key = base64.b64encode(hashlib.sha256(b"made up").digest()).decode().strip("=")
    text = f"é Token = 'abcdefghijkl' token=short AKIA{'A1' * 7} {'0f' * 8} {key} plainwordsaremuchlongerthantwentyletters 2021-01-01/2021-01-02"
    kinds = [(span.kind, text[span.start : span.end]) for span in secret_scan.find_secrets(text)]
    assert kinds == [
        ("assign", "Token = 'abcdefghijkl"),
        ("access", "AKIA" + "A1" * 7),
        ("hex", "0f" * 8),
        ("random", key),
    ]
    clean = [odd for odd in ODD_TEXTS if odd != "a" * 3000]  # which is a run of hex digits
    rows = documents(spark, [text, *clean]).select("text", secret_scan.masked(F.col("text")).alias("masked")).collect()
    assert rows[0].masked.startswith("é [SECRET]' token=short [SECRET] [SECRET] [SECRET] plainwords")
    assert all(row.masked == row.text for row in rows[1:])


@pytest.mark.parametrize("length", range(2, 80))
def test_short_texts_are_like_their_half_edited_versions(length):
    random.seed(length)
    text, other = "".join(random.sample(string.printable, k=length)), "é" * length
    edited = text[: length - length // 2] + other[: length // 2]
    prints = [fingerprints.describe(fingerprints.PrefixHashes(version)) for version in (text, edited, other)]
    assert 0 < fingerprints.likeness(prints[0], prints[1]) < 1
    assert fingerprints.likeness(prints[0], prints[2]) == 0


@pytest.mark.parametrize("length", [32, 64, 128])
@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase])
def test_keys_of_one_letter_case_are_found(letters, length):
    random.seed(10)
    keys = ["".join(random.choices(letters + string.digits, k=length)) for _ in range(200)]  # made up
    found = [secret_scan.find_secrets(f"see {key} there") == [(4, 4 + length, "random")] for key in keys]
    assert sum(found) >= 190


@pytest.mark.parametrize("own", ["", "-_", "+/"])
@pytest.mark.parametrize("before, after", [("files/my-app/", ""), ("img/{hex}/my_app/", "/download-file"), ("img/{hex}/", "")])
def test_keys_in_paths_are_found(before, after, own):
    random.seed(11)
    before = before.format(hex="0f" * 8)
    found = 0
    for _ in range(200):
        key = "".join(random.choices(string.ascii_letters + string.digits + own, k=43))  # made up
        spans = secret_scan.find_secrets(f"{before}{key}{after}")
        hidden = {place for span in spans for place in range(span.start, span.end)}
        found += len(hidden & set(range(len(before), len(before) + 43))) >= 39 and len(hidden - set(range(len(before), len(before) + 43))) <= 20
    assert found >= 180


def test_paths_of_words_are_no_keys():
    paths = ["blog/2021/05/12/how-to-build-a-b2b-app", "en/summer_photos-2019/holiday/mp3-player_v2/manual", "a-b/c_d/e-f/g_h/1-2/i_j/k-l"]
    assert [secret_scan.find_secrets(path) for path in paths] == [[]] * 3


def test_names_with_numbers_are_no_keys():
    names = ["summerholidayphotos2019", "order2status2report2021", "windows10professionaledition", "customeraccount365backup"]
    assert [secret_scan.find_secrets(name) for name in names] == [[]] * 4


def test_mix_meets_targets(spark):
    random.seed(6)
    texts = [" ".join(["w"] * random.randrange(0, 40)) for _ in range(900)] + [None]
    names = [None, "a", "b", "tiny"]
    source = lambda n: "a" if n % 3 == 0 else names[n % 4] if n % 50 else "tiny"
    docs = documents(spark, texts, source)
    mix = mixing.mix_sources(docs).toPandas()
    assert mix.equals(mixing.mix_sources(docs.repartition(5)).toPandas().sort_values("doc_id").set_index(mix.sort_values("doc_id").index).loc[mix.index])
    by_source = mix.groupby("source", dropna=False).agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (by_source["size"] == by_source.source_size).all()
    assert abs(by_source.target.sum() - mix["size"].sum()) < 1e-3
    assert (by_source.target <= 3 * by_source.source_size + 1e-6).all()
    assert ((by_source.taken - by_source.target).abs() <= 20).all()
    assert (mix.taken <= 3 * mix["size"]).all() and len(mix) == len(texts)


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1), (None, 989)], "name string, source_size long")
    targets = {row.name: row.target for row in mixing.source_targets(sizes).collect()}
    assert targets == {"a": 30.0, "b": 3.0, None: 967.0}


def test_languages_learnt_from_labels(spark):
    random.seed(7)
    words = {"en": ["the", "and", "with", "which"], "de": ["der", "und", "nicht", "für"]}
    lang = lambda n: ["en", "de"][n % 2]
    texts = [" ".join(random.choices(words[lang(n)], k=30)) for n in range(80)]
    network = language_id.learn_languages(documents(spark, texts, lang=lang))
    unseen = [" ".join(random.choices(words[lang(n)], k=400)) for n in range(20)] + [None, "", "12 !"]
    found = [r[0] for r in documents(spark, unseen).select(language_id.identify(F.col("text"), network)).collect()]
    assert [f.language for f in found] == [lang(n) for n in range(20)] + ["und"] * 3
    assert all(0.5 < f.score <= 1 for f in found[:20]) and {f.score for f in found[20:]} == {0.0}


def test_empty_tables(spark, tokenizer):
    none = documents(spark, ["x"]).where("doc_id < 0")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    network = language_id.learn_languages(none)
    assert none.select(language_id.identify(F.col("text"), network), bpe.encode_and_decode(F.col("text"), tokenizer)).count() == 0


def test_texts_of_number_signs_have_no_language():
    texts = ["½ ²", "① Ⅷ", "12 !", "", None, "plain words"]
    found = language_id.Reader(language_id.train(["some plain words"], ["en"])).languages(texts)
    assert [language for language, _ in found] == ["und"] * 5 + ["en"]
