"""Edge cases of the rules, merges, classification and text cleaning, on small
rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.casts import cast_flag_lenient, epoch_to_utc_text, parse_utc_strict
from tierflow.functions.classify import classify_format
from tierflow.functions.text import clean_text, collapse_whitespace, html_unescape, normalize_punctuation, strip_quotes
from tierflow.operators.merge import apply_merge, replay_changes, replay_final, replay_merge_if_changed
from tierflow.operators.quality import Rule, Suite, suite_from_dict
from tierflow.operators.star import dimension_members, fact_from_changes
from tierflow.plans.bronze import route_batches
from tierflow.plans.silver import silver_input
from tierflow.schemas import BRONZE_SCHEMA, LANDING_COLUMNS, LANDING_SCHEMA, SILVER_COLUMNS
from tierflow.streaming.runner import non_empty_batches
from tierflow.streaming.store import BatchFolderTable

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 5, 12, 0, 0, tzinfo=UTC)

SUITE = suite_from_dict({
    "name": "posts_bronze_suite",
    "expectations": [
        {"type": "expect_table_columns_to_match_set", "kwargs": {"column_set": LANDING_COLUMNS + ["load_time"], "exact_match": True}},
        {"type": "expect_column_values_to_not_be_null", "kwargs": {"column": "post_id"}},
        {"type": "expect_column_values_to_not_be_null", "kwargs": {"column": "title"}},
        {"type": "expect_column_values_to_match_strftime_format", "kwargs": {"column": "created_utc", "strftime_format": "%Y-%m-%d %H:%M:%S"}},
        {"type": "expect_column_values_to_be_in_set", "kwargs": {"column": "is_video", "value_set": ["True", "False"]}},
        {"type": "expect_column_values_to_be_in_set", "kwargs": {"column": "is_self", "value_set": ["True", "False"]}},
        {"type": "expect_column_values_to_be_between", "kwargs": {"column": "upvote_ratio", "min_value": 0.0, "max_value": 1.0}},
    ],
})


def landing_row(post_id="p1", title="t", score=1, ratio=0.5, comments=0, flair="f", video="False", self_="False",
                created="2026-01-01 00:00:00", minutes=0, author="a", domain="d.example"):
    return (post_id, title, author, score, ratio, comments, flair, video, self_, domain, "https://x/" + str(post_id),
            created, None, T0 + dt.timedelta(minutes=minutes))


LANDING_BATCH_SCHEMA = T.StructType(LANDING_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


def landing_df(spark, rows, batches):
    return spark.createDataFrame([tuple(r) + (b,) for r, b in zip(rows, batches)], LANDING_BATCH_SCHEMA)


def replay(spark, rows, batches):
    bronze = landing_df(spark, rows, batches).withColumn("load_time", F.lit(T0))
    return replay_merge_if_changed(silver_input(bronze), "post_id", "batch_id", tiebreak=LANDING_COLUMNS)


def outcomes(rep):
    return sorted((r["post_id"], r["batch_id"], r["_outcome"]) for r in rep.select("post_id", "batch_id", "_outcome").collect())


def test_null_metric_is_no_change(spark):
    rep = replay(spark, [landing_row(score=None), landing_row(score=5, minutes=1)], [0, 1])
    assert outcomes(rep) == [("p1", 0, "insert"), ("p1", 1, "unchanged")]


def test_title_only_edit_is_no_change(spark):
    rep = replay(spark, [landing_row(title="old"), landing_row(title="new", minutes=1)], [0, 1])
    assert outcomes(rep) == [("p1", 0, "insert"), ("p1", 1, "unchanged")]
    assert replay_final(rep, "post_id", "batch_id").select("title").first()[0] == "old"


def test_held_row_not_previous_row_decides(spark):
    # score NULL in batch 1 keeps the batch-0 row; batch 2 equals batch 0 -> unchanged
    rows = [landing_row(score=3, comments=1), landing_row(score=None, comments=2, minutes=1), landing_row(score=3, comments=1, minutes=2)]
    rep = replay(spark, rows, [0, 1, 2])
    assert outcomes(rep) == [("p1", 0, "insert"), ("p1", 1, "update"), ("p1", 2, "update")]
    rows = [landing_row(score=3, comments=1), landing_row(score=None, comments=1, minutes=1), landing_row(score=3, comments=1, minutes=2)]
    rep = replay(spark, rows, [0, 1, 2])
    assert outcomes(rep) == [("p1", 0, "insert"), ("p1", 1, "unchanged"), ("p1", 2, "unchanged")]


def test_late_older_row_replaces_silver_but_gold_keeps_newer(spark):
    rows = [landing_row(score=10, minutes=10), landing_row(score=7, minutes=1)]
    rep = replay(spark, rows, [0, 1])
    final = replay_final(rep, "post_id", "batch_id").first()
    assert final["score"] == 7
    changes = replay_changes(rep, "post_id", "batch_id", SILVER_COLUMNS, F.lit(T0))
    types = sorted((r["_commit_version"], r["_change_type"]) for r in changes.collect())
    assert types == [(0, "insert"), (1, "update_postimage"), (1, "update_preimage")]
    fact = fact_from_changes(changes).first()
    assert fact["score"] == 10


def test_newest_row_per_batch_and_tie_to_smallest_row(spark):
    rows = [landing_row(score=1, minutes=5, title="b"), landing_row(score=2, minutes=5, title="a"), landing_row(score=9, minutes=1)]
    rep = replay(spark, rows, [0, 0, 0])
    assert rep.select("title", "score").collect()[0].asDict() == {"title": "a", "score": 2}


def test_two_reasons_in_suite_order(spark):
    batch = landing_df(spark, [landing_row(title=None, ratio=1.5)], [0])
    good, bad = route_batches(batch, SUITE)
    assert good.count() == 0
    (row,) = bad.collect()
    assert row["violated_rules"] == "[title] expect_column_values_to_not_be_null; [upvote_ratio] expect_column_values_to_be_between"
    assert row["gx_batch_id"] == "0"
    assert '"title"' not in row["raw_data"] and '"upvote_ratio":1.5' in row["raw_data"]


def test_wrong_header_quarantines_whole_batch(spark):
    batch = landing_df(spark, [landing_row(), landing_row(post_id="p2")], [0, 0])
    good, bad = route_batches(batch, SUITE, False)
    assert good.count() == 0
    assert {r[0] for r in bad.select("violated_rules").collect()} == {"Table-level Error"}


def test_missing_suite_loads_unchecked(spark):
    batch = landing_df(spark, [landing_row(title=None)], [0])
    good, bad = route_batches(batch, None)
    assert good.count() == 1 and bad.count() == 0


@pytest.mark.parametrize("text,ok", [
    ("2026-01-07 06:01:42", True), ("2026-1-7 6:1:42", False), ("2026-02-30 00:00:00", False),
    (" 2026-01-07 06:01:42", False), ("2026-01-07T06:01:42Z", False), ("1767744000", False), ("", False),
])
def test_strict_datetime(spark, text, ok):
    v = spark.createDataFrame([(text,)], "c string").select(parse_utc_strict("c")).first()[0]
    assert (v is not None) == ok
    if ok:
        assert v.replace(tzinfo=None) == dt.datetime(2026, 1, 7, 6, 1, 42)


def test_passing_edges(spark):
    rows = [landing_row(ratio=0.0), landing_row(ratio=1.0), landing_row(ratio=None), landing_row(video=None, created=None)]
    good, bad = route_batches(landing_df(spark, rows, [0] * 4), SUITE)
    assert good.count() == 4 and bad.count() == 0


def test_nan_ratio_and_lower_case_flag_fail(spark):
    rows = [landing_row(ratio=float("nan")), landing_row(video="true"), landing_row(self_=" False")]
    good, bad = route_batches(landing_df(spark, rows, [0] * 3), SUITE)
    assert good.count() == 0 and bad.count() == 3


def test_classification(spark):
    df = spark.createDataFrame([(True, True), (None, None), (False, True), (None, False)], "is_self boolean, is_video boolean")
    assert [r[0] for r in df.select(classify_format()).collect()] == ["text", "Others", "video", "Others"]


def test_null_flair_keeps_fact_without_member(spark):
    rep = replay(spark, [landing_row(flair=None)], [0])
    changes = replay_changes(rep, "post_id", "batch_id", SILVER_COLUMNS, F.lit(T0))
    assert fact_from_changes(changes).count() == 1
    dims = dimension_members(changes)
    assert dims.where("dimension = 'flair'").count() == 0
    assert dims.where("dimension = 'author'").count() == 1


def test_text_cleaning_cases(spark):
    # made-up strings for the test
    df = spark.createDataFrame([("&amp;amp;",), ("&quot;a&quot;",), (None,), ("a\r\nb \u2014 c\u200b\u3000",)], "v string")
    assert [r[0] for r in df.select(clean_text("v")).collect()] == ["&amp;", "a", "", "a b - c"]
    assert [r[0] for r in df.select(html_unescape("v")).collect()][:3] == ["&amp;", '"a"', None]


def test_text_steps(spark):
    df = spark.createDataFrame(
        [("it\u2019s \"ok\" \\ \u2018x\u2019 \u201cy\u201d",), ("a\u2014b c\u200bd\u2013e",), ("  a\t\n b  c\u001f ",)], "v string"
    )
    assert df.select(strip_quotes("v")).first()[0] == "its ok  x y"
    assert df.select(normalize_punctuation("v")).collect()[1][0] == "a-b cd\u2013e"
    assert df.select(collapse_whitespace("v")).collect()[2][0] == "a b c"


def test_lenient_flags(spark):
    df = spark.createDataFrame([(v,) for v in ["True", " false", "YES", "t", "0", "n", "x", None]], "c string")
    assert [r[0] for r in df.select(cast_flag_lenient(F.col("c"))).collect()] == [True, False, True, True, False, False, None, None]


def test_epoch_text(spark):
    df = spark.createDataFrame([(1767204000.9,), (None,)], "t double")
    assert [r[0] for r in df.select(epoch_to_utc_text("t")).collect()] == ["2025-12-31 18:00:00", None]


def test_merge_into_state_keeps_null_keys_and_unchanged(spark):
    target = spark.createDataFrame(
        [("p1", 1, 1, 0.5), (None, 9, 9, 0.9), ("p2", 2, 2, 0.5)], "post_id string, score int, comments int, upvote_ratio double"
    )
    source = spark.createDataFrame([("p1", 1, 1, 0.5), ("p2", 3, 2, 0.5), ("p3", 1, 1, 0.1)], target.schema)
    merged = sorted((r["post_id"] or "", r["score"]) for r in apply_merge(target, source, "post_id").collect())
    assert merged == [("", 9), ("p1", 1), ("p2", 3), ("p3", 1)]


def test_replayed_batch_adds_nothing(spark, tmp_path):
    table = BatchFolderTable(spark, str(tmp_path / "t"), BRONZE_SCHEMA)
    rows = landing_df(spark, [landing_row()], [0]).withColumn("load_time", F.lit(T0)).drop("batch_id")
    assert table.write(rows, 7) is True
    assert table.write(rows, 7) is False
    assert table.read().count() == 1


def test_empty_batch_writes_nothing(spark):
    calls = []
    run = non_empty_batches(lambda df, i: calls.append(i))
    run(spark.createDataFrame([], "a int"), 0)
    run(spark.createDataFrame([(1,)], "a int"), 1)
    assert calls == [1]


def test_rule_labels():
    r = Rule(2, "expect_column_values_to_not_be_null", "post_id")
    assert r.label == "[post_id] expect_column_values_to_not_be_null"
    assert Suite("s", (r,)).row_rules == (r,)
