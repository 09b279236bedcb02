"""The parallel replay, text cleaning and approximate reports against
brute-force versions written here."""

from __future__ import annotations

import html
import json
import math
import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import canon
from tierflow.functions.text import collapse_whitespace
from tierflow.operators.merge import replay_outcomes
from tierflow.plans import analytics, gold_jobs, landing_jobs, listing_jobs
from tierflow.sources.tables import read_table


def sequential_merge(seq):
    """Merge (batch, score, comments, ratio) rows of one key in batch order,
    one merge at a time: NULL on either side is no difference."""
    held, out = None, []
    for b, *vals in sorted(seq):
        if held is None:
            out.append((b, "insert"))
            held = vals
        elif any(a is not None and v is not None and a != v for a, v in zip(held, vals)):
            out.append((b, "update"))
            held = vals
        else:
            out.append((b, "unchanged"))
    return out


metric = st.one_of(st.none(), st.integers(0, 3))
key_seq = st.lists(st.tuples(metric, metric, st.one_of(st.none(), st.sampled_from([0.5, 0.75]))), min_size=1, max_size=8)


@settings(max_examples=6, deadline=None)
@given(st.lists(key_seq, min_size=1, max_size=40))
def test_replay_equals_sequential_merges(spark, keys):
    rows, want = [], []
    for k, seq in enumerate(keys):
        batches = sorted(random.Random(k).sample(range(20), len(seq)))
        tagged = [(b, *v) for b, v in zip(batches, seq)]
        rows += [(f"k{k}", b, s, c, u) for b, s, c, u in tagged]
        want += [(f"k{k}", b, o) for b, o in sequential_merge(tagged)]
    df = spark.createDataFrame(rows, "post_id string, batch_id long, score int, comments int, upvote_ratio double")
    got = replay_outcomes(df, "post_id", "batch_id").select("post_id", "batch_id", "_outcome").collect()
    assert sorted(tuple(r) for r in got) == sorted(want)


def py_collapse(s):
    return " ".join(s.replace("\r", " ").replace("\n", " ").split())


def py_clean(s):
    s = html.unescape(s or "")
    s = s.replace("\r", " ").replace("\n", " ")
    for ch in "\"'\u201c\u201d\u2018\u2019\\":
        s = s.replace(ch, "")
    s = s.replace("\u2014", "-").replace("\u00a0", " ").replace("\u200b", "")
    return " ".join(s.split())


def listing_values(sf_dir):
    out = {}
    import duckdb

    con = duckdb.connect()
    for page_id, status, body in con.execute(f"SELECT page_id, http_status, body FROM '{sf_dir}/listing_pages.parquet'").fetchall():
        if status != 200:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        kids = (doc.get("data") or {}).get("children")
        if kids is None:
            continue
        for i, kid in enumerate(kids):
            d = (kid or {}).get("data") or {}
            out[(page_id, i, "title")] = d.get("title")
            out[(page_id, i, "selftext")] = d.get("selftext")
    return out


@pytest.mark.parametrize("job,fn", [
    (listing_jobs.html_unescape_job, lambda s: None if s is None else html.unescape(s)),
    (listing_jobs.collapse_whitespace_job, lambda s: None if s is None else py_collapse(s)),
    (listing_jobs.clean_text_job, py_clean),
])
def test_text_steps_match_python(spark, sf01, job, fn):
    want = {k: fn(v) for k, v in listing_values(sf01).items()}
    got = {(r["page_id"], r["position"], r["field"]): r["value"] for r in job(spark, sf01).collect()}
    assert got == want


def test_collapse_covers_unicode_spaces(spark):
    spaces = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    text = f"{spaces}a{spaces}b{spaces}\u200bc"
    got = spark.createDataFrame([(text,)], "v string").select(collapse_whitespace(F.col("v"))).first()[0]
    assert got == py_collapse(text)


def test_listing_flatten_matches_json(spark, sf01):
    values = listing_values(sf01)
    rows = listing_jobs.listing_flatten(spark, sf01).collect()
    assert len(rows) * 2 == len(values)
    for r in rows:
        assert r["title"] == (values[(r["page_id"], r["position"], "title")] or "")


def test_row_ids_unique_and_stable(spark, sf01):
    df = landing_jobs.row_id_tag(spark, sf01)
    first = Counter(tuple(canon(x) for x in r) for r in df.collect())
    second = Counter(tuple(canon(x) for x in r) for r in df.collect())
    assert first == second
    ids = [r["row_id"] for r in df.select("row_id").collect()]
    assert None not in ids and len(ids) == len(set(ids)) == read_table(spark, sf01, "post_snapshots").count()


def test_split_by_ids_is_a_partition(spark, sf01):
    df = landing_jobs.split_by_ids_job(spark, sf01)
    assert df.count() == df.select("row_id").distinct().count() == read_table(spark, sf01, "post_snapshots").count()


def test_route_plus_quarantine_is_the_input(spark, sf01):
    passed = landing_jobs.route_valid_rows(spark, sf01).count()
    quarantined = landing_jobs.quarantine_rows(spark, sf01).count()
    assert passed + quarantined == landing_jobs.validate_fail_open(spark, sf01).count()


def test_approx_distinct_authors_within_bound(spark, sf01):
    import duckdb

    exact = dict(duckdb.connect().execute(
        f"SELECT CAST(timezone('UTC', extracted_time) AS DATE), count(DISTINCT author) FROM '{sf01}/post_snapshots.parquet' "
        "WHERE author IS NOT NULL AND extracted_time IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r["day"]: r["authors_approx"] for r in analytics.approx_distinct_authors_daily(spark, sf01).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    assert close >= 0.95 * len(exact)


def test_heavy_authors_bound(spark, sf01):
    import duckdb

    counts = dict(duckdb.connect().execute(f"SELECT author, count(*) FROM '{sf01}/post_snapshots.parquet' WHERE author IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r["author"]: r["est_rows"] for r in analytics.approx_heavy_authors(spark, sf01).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[a] >= 0.009 * n and abs(got[a] - counts[a]) <= 0.001 * n for a in got)


def test_score_quantiles_rank_bound(spark, sf01):
    fact = gold_jobs.current_facts(spark, sf01).where(F.col("score").isNotNull()).select("format", "score").collect()
    by_format = {}
    for r in fact:
        by_format.setdefault(r["format"], []).append(r["score"])
    for r in gold_jobs.score_quantiles_by_format(spark, sf01).collect():
        values = sorted(by_format[r["format"]])
        n = len(values)
        assert r["posts"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_odd_tables_present(data_root):
    assert os.path.isdir(os.path.join(data_root, "odd"))


def test_flair_model_learns_a_signal(spark):
    from tierflow.plans.flair_model import holdout_accuracy, suggest_flairs

    # made-up posts whose titles name their flair
    words = {"Food": "laksa satay noodle", "Housing": "flat lease rent", "Jobs": "boss office salary"}
    rows = []
    for i in range(600):
        flair = list(words)[i % 3]
        w = words[flair].split()
        rows.append((f"p{i}", f"{w[i % 3]} and {w[(i + 1) % 3]} today {i}", flair if i % 10 else None))
    current = spark.createDataFrame(rows, "post_id string, title string, flair string")
    title_acc, top_acc = holdout_accuracy(current.where("flair IS NOT NULL"))
    assert title_acc > 0.9 and top_acc < 0.5
    out = suggest_flairs(current).collect()
    truth = {f"p{i}": list(words)[i % 3] for i in range(600)}
    assert out and all(r["model"] == "title_tokens" for r in out)
    assert sum(r["suggested_flair"] == truth[r["post_id"]] for r in out) / len(out) > 0.9


def test_flair_suggestions_never_worse_than_most_common(spark, sf01):
    from tierflow.operators.merge import current_from_changes
    from tierflow.plans.flair_model import holdout_accuracy, suggest_flairs

    current = current_from_changes(read_table(spark, sf01, "state_changes")).where("post_id IS NOT NULL").select("post_id", "title", "flair")
    current = current.checkpoint()
    title_acc, top_acc = holdout_accuracy(current.where("flair IS NOT NULL"))
    out = suggest_flairs(current)
    assert out.count() == current.where("flair IS NULL").count()
    chosen = {r["model"] for r in out.select("model").distinct().collect()}
    assert chosen == ({"title_tokens"} if title_acc > top_acc else {"most_common"})
