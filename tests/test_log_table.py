"""Tables with a log of commits: replays, compaction and the stages that follow them. All rows are made up."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.operators.quality import suite_from_dict
from tierflow.plans.bronze import DEFAULT_RUN_TIME
from tierflow.schemas import LANDING_COLUMNS
from tierflow.streaming.stages import Store, run_bronze

SCHEMA = T.StructType([T.StructField("n", T.LongType())])


def numbers(df):
    return sorted(r["n"] for r in df.collect())


def land(folder, name, header, rows, time):
    folder.mkdir(exist_ok=True)
    path = folder / name
    path.write_text("\n".join([",".join(header), *rows]) + "\n", encoding="utf-8")
    os.utime(path, (time, time))


def row(post_id, extra=""):
    return f"{post_id},title,ann,1,0.5,2,,False,True,,,2026-01-01 00:00:00,,2026-01-01 01:00:00{extra}"


def test_batches_are_numbered_on_and_the_declared_columns_decide(spark, tmp_path):
    landing = tmp_path / "land ing%20"
    wide = [*LANDING_COLUMNS, "thumbnail"]

    def suite(columns):
        rule = {"type": "expect_table_columns_to_match_set", "kwargs": {"column_set": [*columns, "load_time", "_dq_batch_id"], "exact_match": True}}
        return suite_from_dict({"name": "s", "expectations": [rule, {"type": "expect_column_values_to_not_be_null", "kwargs": {"column": "post_id"}}]})

    def rows(table):
        return sorted(map(tuple, table.select("batch_id", "post_id").collect()))

    for i in range(23):  # three batches, the second with a wrong header, landed against the order of names
        land(landing, f"{99 - i}.csv", wide if i == 12 else LANDING_COLUMNS, [row(f"p{i:02d}", "," * (i == 12))], 1_767_000_000 + i)
    land(landing, "none.csv", LANDING_COLUMNS, [row("")], 1_767_000_100)
    store = Store(spark, str(tmp_path / "store"))
    run_bronze(spark, str(landing), store, suite(LANDING_COLUMNS), DEFAULT_RUN_TIME)
    first = [(i // 10, f"p{i:02d}") for i in range(23) if i // 10 != 1]
    assert rows(store.bronze_rows()) == first
    reasons = {r["violated_rules"]: r["count"] for r in store.quarantine_rows().groupBy("violated_rules").count().collect()}
    assert reasons == {"Table-level Error": 10, "[post_id] expect_column_values_to_not_be_null": 1}
    land(landing, "a.csv", wide, [row("q", ",")], 1_767_000_200)
    run_bronze(spark, str(landing), store, suite(wide), DEFAULT_RUN_TIME)  # the next trigger starts a new batch
    assert rows(store.bronze_rows()) == [*first, (3, "q")]
    assert store.logged_files().where(F.col("batch_id") == 2).count() == 4

    unchecked = Store(spark, str(tmp_path / "unchecked"))
    run_bronze(spark, str(landing), unchecked, None, DEFAULT_RUN_TIME)
    assert unchecked.bronze_rows().count() == 25 and unchecked.quarantine_rows().count() == 0
