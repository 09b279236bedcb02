"""The daily run: fetched listing pages to cleaned CSV snapshots in a landing
folder, then bronze, silver and gold in that order, each draining what is
pending before the next starts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierflow.plans.bronze import read_suite
from tierflow.session import new_work_dir
from tierflow.sources.listing import listings_to_snapshot_rows
from tierflow.sources.snapshot_csv import date_snapshots, scrape_minute_name, write_snapshot_csv
from tierflow.sources.tables import read_table
from tierflow.streaming.stages import Store, run_medallion


def scrape_to_gold_daily(spark: SparkSession, base_dir: str, root: str | None = None, run_time: datetime | None = None) -> DataFrame:
    """Run the whole chain over the listing pages and return the fact table.

    Snapshots are written under ``<root>/landing`` (one headed CSV per fetch,
    named by its scrape minute and page id, and taken in scrape order); the tables live under
    ``<root>/store``. With no ``root`` a new folder under the session's
    checkpoint folder is used."""
    work = root or new_work_dir(spark, "daily")
    landing = f"{work}/landing"
    rows = listings_to_snapshot_rows(read_table(spark, base_dir, "listing_pages"))
    named = rows.withColumn("snapshot", scrape_minute_name("extracted_time", suffix_col="page_id"))
    write_snapshot_csv(named, landing, name_col="snapshot")
    date_snapshots(named, landing, "snapshot", "extracted_time")
    store = Store(spark, f"{work}/store")
    run_medallion(spark, landing, store, read_suite(spark, base_dir), run_time)
    return store.fact_current()
