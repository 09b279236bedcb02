"""The silver stage gives the batch replay's state, with and without compaction."""

import os

import pytest
from pyspark.sql import functions as F

from tierflow.operators.quality import STAGE_COLUMNS, TABLE_COLUMNS_MATCH_SET, Rule, Suite
from tierflow.plans.bronze import DEFAULT_RUN_TIME, bronze_from_tables
from tierflow.plans.silver import replay_silver, silver_final
from tierflow.schemas import LANDING_COLUMNS, SILVER_COLUMNS
from tierflow.streaming import stages
from tierflow.streaming.stages import Store, read_snapshot_files, run_bronze, run_gold, run_silver


@pytest.mark.parametrize("snapshot_every", [0, 1, 2])
def test_silver_stage_in_pieces(spark, sf01, tmp_path, snapshot_every):
    bronze, _ = bronze_from_tables(spark, sf01)
    bronze = bronze.checkpoint()
    batches = sorted(r[0] for r in bronze.select("batch_id").distinct().collect())
    store = Store(spark, str(tmp_path / f"store{snapshot_every}"))
    # land bronze in four parts and run silver after each one
    for part in range(4):
        chunk = batches[part * len(batches) // 4:(part + 1) * len(batches) // 4]
        store.bronze.write(bronze.where(F.col("batch_id").isin(chunk)), part)
        run_silver(spark, store, DEFAULT_RUN_TIME, snapshot_every=snapshot_every)
    got = store.silver_current().select(*SILVER_COLUMNS)
    want = silver_final(replay_silver(bronze))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    if snapshot_every:
        assert store.silver_snapshots.committed_ids()
    run_gold(spark, store)
    assert store.fact_current().where("post_id IS NOT NULL").count() == want.count()


def test_bronze_takes_a_backlog_of_small_files_in_one_trigger(spark, tmp_path):
    """Each file has a header and one row, all made up for the test; the last file's header misses a column."""
    landing = tmp_path / "landing"
    landing.mkdir()
    rest = "," * (len(LANDING_COLUMNS) - 2)
    for i in range(1_015):
        header = ",".join(LANDING_COLUMNS[:-1] if i == 1_014 else LANDING_COLUMNS)
        path = landing / f"s{i:04d}.csv"
        path.write_text(f"{header}\np{i},title{rest}\n")
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    store = Store(spark, str(tmp_path / "store"))
    suite = Suite("columns", (Rule(1, TABLE_COLUMNS_MATCH_SET, None, {"column_set": [*LANDING_COLUMNS, *STAGE_COLUMNS]}),))
    run_bronze(spark, str(landing), store, suite, DEFAULT_RUN_TIME)
    assert store.bronze.committed_ids() == [0]
    got = {(r["post_id"], r["batch_id"]) for r in store.bronze_rows().collect()}
    assert got == {(f"p{i}", i // 10) for i in range(1_010)}
    assert store.quarantine_rows().count() == 5


# Snapshot rows made up for the test, some of them deliberately broken.
ODD_ROWS = [
    'p1,"two\nlines, one ""quoted""",a,5,0.5,1,"",True,False,d,u,2026-01-01 00:00:00,"end\r\n",2026-01-01 00:00:00.5',
    'p2,a "stray" quote,"a"b,x,y,z,,True,False,d,u,,"",2026-01-01 00:00:00',
    "",
    "   ",
    "p3,too few",
    "p4,t,a,1,0.5,1,f,True,False,d,u,c,s,2026-01-01 00:00:00,too,many",
    ' p5," spaced" ,a\r,1, 2 ,1,f,True,False,d,u,c,é\u2028,2026-01-01 00:00:00',
    ',"","",,,,,,,,,,,',
    'p6,"never closed,a\np7,b',
]


def test_bronze_opens_each_small_file_once_and_reads_it_like_the_csv_reader(spark, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    landing.mkdir()
    header = ",".join(LANDING_COLUMNS)
    texts = {"odd": "\n".join([header, *ODD_ROWS]), "marked": f"\ufeff{header}\np8,t\n\n", "bare": header, "late": f"\n{header}\np9,t\n"}
    for name, text in texts.items():
        (landing / f"{name}.csv").write_bytes(text.encode())
    windows = landing / "windows.csv"
    windows.write_bytes(f"{header}\r\np10,t\r\n".encode())
    want = read_snapshot_files(spark, [str(p) for p in landing.iterdir()]).select(*LANDING_COLUMNS).localCheckpoint()
    opened = []
    monkeypatch.setattr(stages, "read_snapshot_files", lambda spark, paths: opened.extend(paths) or read_snapshot_files(spark, paths))
    store = Store(spark, str(tmp_path / "store"))
    run_bronze(spark, str(landing), store, None, DEFAULT_RUN_TIME)
    got = store.bronze_rows().select(*LANDING_COLUMNS)
    assert want.count() >= 10
    assert got.exceptAll(want).collect() == [] and want.exceptAll(got).collect() == []
    assert store.logged_files().count() == 5
    assert [p.rsplit("/", 1)[-1] for p in opened] == ["windows.csv"]
