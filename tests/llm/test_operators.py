"""The training-data operators against brute force, round trips and held-out accuracy. All rows are made up."""

import math
import os
import re
import textwrap

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tierflow.llm import byte_bpe, license_scan, main_text, projection_dedup, quality_classifier, simhash_dedup, source_mixing, topk_search, url_filter
from tierflow.llm.dom import read_page
from tierflow.llm.vectors import finite_vectors

DOCS = "doc_id long, text string, component_id string, row string, id int"


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY_FILE))


def docs(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts], DOCS)


def test_simhash_groups(spark):
    words = [f"w{i}" for i in range(300)]
    near = " ".join(words[:-1] + ["other"])
    rows = [(5, " ".join(words)), (3, near), (3, near), (9, None), (8, ""), (None, " ".join(words)), (7, "a b"), (1, "c " * 50_000)]
    got = simhash_dedup.simhash_groups(docs(spark, rows)).collect()
    assert len(got) == len(rows)
    prints = {t: simhash_dedup.fingerprint_of(t, 3) & (2**64 - 1) for _, t in rows}
    for r in got:
        linked = {prints[t] for i, t in rows if i == r["doc_id"]}
        while True:  # all fingerprints reachable over links
            more = {p for p in prints.values() if any((p ^ q).bit_count() <= 3 for q in linked)} | linked
            if more == linked:
                break
            linked = more
        assert r["component_id"] == min(i for i, t in rows if i is not None and prints[t] in linked)
    kept = simhash_dedup.one_of_each_group(docs(spark, rows))
    assert kept.columns == docs(spark, []).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in got})
    assert simhash_dedup.simhash_groups(docs(spark, [])).count() == 0


def test_close_fingerprints_finds_every_pair(spark):
    rng = np.random.default_rng(0)
    base = rng.integers(-(2**63), 2**63, 150)
    flipped = [int(b) ^ int(np.bitwise_or.reduce(np.left_shift(1, rng.integers(0, 63, k)))) for b in base for k in (1, 2, 3, 4)]
    values = sorted({*map(int, base), *flipped})
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for most in (0, 1, 2, 3):
        want = {(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if ((a ^ b) & (2**64 - 1)).bit_count() <= most}
        assert {tuple(r) for r in simhash_dedup.close_fingerprints(df, most).collect()} == want


def test_linked_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 16))
    x = [c + rng.standard_normal(16) * s for c in centres for s in (0.0, 0.0, 0.15, 0.25, 0.3)]
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)]
    odd = [(900, None, "a"), (901, [0.0] * 16, "a"), (902, [math.nan] * 16, "a"), (903, [None] * 16, "a"), (904, [1.0], "a"), (None, x[0].tolist(), "a"), (0, x[0].tolist(), "a")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, root string")
    got = projection_dedup.linked_vectors(df).collect()
    units = np.array(x) / np.linalg.norm(x, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    component = np.arange(len(x))
    for _ in x:
        component = np.array([min([component[i], *component[linked[i]]]) for i in range(len(x))])
    assert len(got) == len(df.collect()) and linked.any()
    for r in got:
        i = r["vec_id"]
        want = (0, i, i is not None) if i is None or i >= len(x) else (linked[i].sum(), component[i], component[i] == i)
        assert (r["n_links"], r["component_id"], r["kept"]) == want
    assert projection_dedup.linked_vectors(df.limit(0)).count() == 0


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-3, 4, (700, 6)).astype(float)  # small numbers make many ties
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = finite_vectors(rows, "vec_id", "embedding")
    got = {(r["query_id"], r["rank"], r["id"], r["score"]) for r in topk_search.top_k(found, found.where("id % 50 = 0"), 5).collect()}
    want = set()
    for q in range(0, 700, 50):
        scores = x @ x[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)}
    assert got == want
    few = found.where("id < 3")
    assert topk_search.top_k(few, few, 5).count() == 6


def test_bpe_equals_the_public_library(spark, vocabulary):
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(vocabulary.tokens)}, special_tokens={})
    texts = ["", "it's  two  spaces ", "a \n b\n\n  c\t", "漢字 Ünï 😀 ½ ٣", "<|endoftext|>", "x" * 30_000, " \x1c \x85\xa0 ", None]
    for r in byte_bpe.encode_texts(docs(spark, enumerate(texts)), vocabulary, decoded="back").collect():
        assert r["ids"] == reference.encode_ordinary(r["text"] or "") and bytes(r["back"]) == (r["text"] or "").encode()


def test_url_rules(spark):
    urls = {
        "http://a.com/x": "com/", "http://a.com": None, "http://WWW.Example.com/en/1?q": "www.example.com/en/", "https://b.example.com/en/": "example.com/en/",
        "http://notexample.com/en/": "com/", "ftp://x.net/es/1#f": "net/es/", "http://x.net/de/": None, "no scheme": None, None: None, "http://com/": "com/",
    }
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(0, "http://a.com/x", "x")], "page_id long, url string, rule string")
    rules = spark.createDataFrame(url_filter.PAGE_RULES, "rule string, verdict string")
    got = url_filter.judge_urls(rows, rules).collect()
    assert len(got) == len(urls) + 1
    for r in got:
        rule = list(urls.values())[r["page_id"]]
        assert r["rule"] == rule and r["verdict"] == dict(url_filter.PAGE_RULES).get(rule, "allow")


@pytest.mark.parametrize("block", [1, 4])
def test_mix_keeps_to_the_shares(spark, block):
    rows = [(i, s) for s, n in (("big", 900), ("mid", 200), ("small", 61), (None, 40)) for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, source string").withColumn("mix_position", F.lit("old"))
    shares = {"big": 5, "mid": 3, "small": 1}
    got = sorted(source_mixing.mix_sources(df, shares, block_rows=block).collect(), key=lambda r: r["mix_position"])
    assert [r["mix_position"] for r in got] == list(range(len(rows)))
    assert sorted((r["doc_id"], str(r["source"])) for r in got) == sorted((i, str(s)) for i, s in rows)
    seen = dict.fromkeys([*shares, None], 0)
    for n, r in enumerate(got, 1):
        seen[r["source"]] += 1
        if r["on_target"]:
            assert all(abs(seen[s] - n * w / 10) < block + 1e-9 for s, w in {**shares, None: 1}.items())
    assert source_mixing.mix_sources(df.limit(0), shares).count() == 0


def test_mix_damps_a_large_source_among_many_small_ones(spark):
    df = spark.range(1200).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 400, "hot").otherwise(F.concat(F.lit("s"), F.col("id"))).alias("source"))
    got = sorted(source_mixing.mix_sources(df, source_mixing.tempered_shares(df, "source")).collect(), key=lambda r: r["mix_position"])
    assert [r["mix_position"] for r in got] == list(range(1200)) and sum(r["on_target"] for r in got) >= 800
    seen = 0
    for n, r in enumerate(got[:800], 1):
        seen += r["source"] == "hot"
        assert abs(seen - n * 20 / 820) < 1.5


def test_tokens_keep_the_place_in_the_mix(spark):
    df = spark.createDataFrame([(i, "big" if i < 90 else f"s{i}", f"text {i}") for i in range(100)], "doc_id long, source string, text string")
    mixed = corpus_pipeline.mix(spark, df, "")
    want = {r["doc_id"]: r["mix_position"] for r in mixed.collect()}
    tokens = corpus_pipeline.tokenize(spark, mixed.orderBy("text"), "")
    assert sorted(want.values()) == list(range(100)) and {r["doc_id"]: r["mix_position"] for r in tokens.collect()} == want


def test_licences_from_notices_and_folders(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c.txt", "no notice"), ("a/d.txt", "text\nLicensed under the Apache License, Version 2.0."),
        ("e/f.txt", None), (None, "x"), ("a/b/c.txt", "no notice"), ("g.txt", "a driving licence costs money and takes many weeks of practice"),
    ]
    got = {(r["path"], r["license"], r["origin"]) for r in license_scan.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {
        ("a/LICENSE", "MIT", "notice"), ("a/b/c.txt", "MIT", "folder"), ("a/d.txt", "Apache-2.0", "notice"), ("e/f.txt", None, "none"), (None, None, "none"), ("g.txt", None, "none"),
    }


def test_licences_from_whole_texts_and_wrapped_headers(spark):
    full = {name: "Copyright 2020 A. Nyone\n\n" + "\n".join(textwrap.wrap(text, 70)) for name, text in license_scan.TEMPLATES if len(text) > 900}
    header = next(text for name, text in license_scan.TEMPLATES if name == "GPL-3.0" and "redistribute" in text)
    files = [(f"{name}/{file}", text if file == "LICENSE" else "x = 1") for name, text in full.items() for file in ("LICENSE", "a.py")]
    files.append(("gpl.py", "\n".join("# " + line for line in textwrap.wrap(header, 60)) + "\n\nx = 1"))
    got = {r["path"]: r["license"] for r in license_scan.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert len(full) == 3 and got == {path: path.split("/")[0] for path, _ in files if "/" in path} | {"gpl.py": "GPL-3.0"}


def test_grades_on_held_out_texts():
    rng = np.random.default_rng(3)
    plain = [f"word{i}" for i in range(400)]

    def text(grade):
        words = rng.choice(plain, 60).tolist() + ["nasty"] * int(grade == 1)
        return " ".join(w + "%%%" * int(grade == 0) for w in words)

    grades = rng.integers(0, 3, 900)
    texts = [text(g) for g in grades]
    model = quality_classifier.fit([quality_classifier.features(t) for t in texts[:600]], grades[:600], 3)
    tails = model.tails(texts[600:])
    assert np.mean((tails >= 0.5).sum(axis=1) == grades[600:]) > 0.9 and (np.diff(tails, axis=1) <= 0).all()
    assert (quality_classifier.fit([], np.array([], int), 3).tails([None, "x"]) > 0.99).all()


def test_main_text(spark):
    body = "Plain sentences of the article, which go on for a while, as articles do. " * 3
    page = f"<nav><ul><li><a href=/>Menu</a></ul></nav><div class=ad>Buy</div><article><h1>Title</h1><p>One &amp; {body}<p>Two\n words</article><footer>Foot</footer>"
    got = [r[0] for r in spark.createDataFrame([(page,), (None,), ("",)], "html string").select(main_text.main_text(F.col("html"))).collect()]
    assert got == ["\n".join(["Title", " ".join(f"One & {body}".split()), "Two words"]), "", ""]
    rng = np.random.default_rng(77)
    model, right = main_text.article_model(), 0
    for _ in range(100):
        composed = read_page(main_text.training_page(rng))
        kept = main_text.choose(composed, model.margins(main_text.describe(composed, model.names, model.tags)))
        right += main_text.page_text(composed, kept) == main_text.page_text(composed, [True] + [e.keep for e in composed.elements[1:]])
    assert right >= 85


def test_formulas_are_part_of_the_text():
    page = read_page("<p>Here <math><mi>x</mi><mspace/><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.</p>")
    assert "".join(text for _, _, text in page.texts) == "Here x=2 holds." and len({block for block, _, _ in page.texts}) == 1


@pytest.mark.parametrize("partitions", ["4", "200"])
def test_equal_vectors_are_always_linked(spark, partitions):
    rng = np.random.default_rng(9)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.repeat(rng.standard_normal((60, 16)), 2, axis=0))], "vec_id long, embedding array<double>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = projection_dedup.linked_vectors(df).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {(r["vec_id"], r["component_id"], r["n_links"]) for r in got} == {(i, i // 2 * 2, 1) for i in range(120)}


def test_pairs_are_found_among_vectors_that_point_one_way(spark):
    """All vectors have a cosine of about 0.9 with each other, those of a pair 0.955."""
    rng, n = np.random.default_rng(4), 6000
    shared, own = np.zeros(64), rng.standard_normal((n, 63))
    shared[0] = 1
    own[1:800:2] = own[0:800:2] * 0.56 + own[1:800:2] * (1 - 0.56**2) ** 0.5
    x = np.sqrt(0.9) * shared + np.sqrt(0.1) * np.pad(own / np.linalg.norm(own, axis=1)[:, None], ((0, 0), (1, 0)))
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    got = {r["vec_id"]: r["n_links"] for r in projection_dedup.linked_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")).collect()}
    want = linked.sum(axis=1)
    assert want.sum() > 400 and sum(got[i] for i in range(n)) >= 0.99 * want.sum() and all(got[i] <= want[i] for i in range(n))


def test_notices_are_compared_by_plain_cosines(spark):
    """Similarities equal those of a plain Python version."""
    texts = ["Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0, see the file", "this license is ours and no other applies", "under GNU General Public License, version 3", "no words of that kind"]

    def words(text):
        return [w for w in re.split("[^a-z0-9]+", re.sub(r"(\d)\.0\b", r"\1", text.lower())) if w]

    known = {w for _, t in license_scan.TEMPLATES for w in words(t)}
    idf = {w: math.log((len(texts) + 1) / (sum(w in words(t) for t in texts) + 1)) + 1 for w in known}

    def vector(text):
        found = {w: words(text).count(w) * idf.get(w, math.log(len(texts) + 1) + 1) for w in words(text)}
        length = math.sqrt(sum(x * x for x in found.values()))
        return {w: x / length for w, x in found.items()}

    want = {}
    for i, text in enumerate(texts):
        best = max(sum(x * vector(t).get(w, 0) for w, x in vector(text).items()) for _, t in license_scan.TEMPLATES)
        want[str(i)] = pytest.approx(best, abs=1e-6) if best >= 0.75 else None
    got = license_scan.scan_licenses(spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "path string, text string")).collect()
    assert {r["path"]: r["similarity"] for r in got} == want and sum(v is not None for v in want.values()) >= 2
    assert license_scan.scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0
