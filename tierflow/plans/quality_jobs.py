"""Jobs that keep rule violations as data: reasons in a table of their own, a report on a suite as it is declared, and
the release of quarantined rows after a rule has changed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.quality import IN_SET, Suite, header_report, reasons, reasons_per_row, suite_report, violations_table
from tierflow.plans.bronze import bronze_from_tables, read_suite
from tierflow.schemas import LANDING_COLUMNS, LANDING_SCHEMA
from tierflow.session import written
from tierflow.sources.landing import landing_batches, header_names, plan_micro_batches
from tierflow.sources.tables import read_table

SNAPSHOT_COLUMNS = [*LANDING_COLUMNS, "source_file"]


def attach_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot rows that break rules, with their reasons from a stored table of violations.

    Rows are written once with an id each, so that equal rows stay apart and both tables keep
    the ids, in whatever order they are read."""
    tagged = written(read_table(spark, base_dir, "post_snapshots").select(*SNAPSHOT_COLUMNS, F.monotonically_increasing_id().alias("row_id")), "tagged-rows")
    violations = written(violations_table(tagged, read_suite(spark, base_dir)), "violations")
    return tagged.join(reasons_per_row(violations), "row_id").select(*SNAPSHOT_COLUMNS, "violated_rules", "violations")


def declared_suite_report(spark: SparkSession, base_dir: str, suite: Suite | None = None) -> DataFrame:
    """Each landing batch's failures of every rule of the suite, the column set included. By default the suite is
    the one that the bronze table declares."""
    suite = suite or read_suite(spark, base_dir)
    manifest = read_table(spark, base_dir, "snapshot_files")
    plan = plan_micro_batches(manifest)
    rows = landing_batches(manifest, read_table(spark, base_dir, "post_snapshots"), plan=plan)
    files = header_report(plan.select("batch_id", F.coalesce(header_names(), F.array().cast("array<string>")).alias("names")), suite)
    return suite_report(rows, files, suite).select("batch_id", "rule_no", "rule_type", "failed_files", "failed_rows", "success")


def with_more_values(suite: Suite, values: dict[str, Sequence[str]]) -> Suite:
    """The suite with further allowed values for the columns named in ``values``."""

    def changed(rule):
        more = values.get(rule.column, ()) if rule.rule_type == IN_SET else ()
        return replace(rule, kwargs={**rule.kwargs, "value_set": [*rule.kwargs["value_set"], *more]}) if more else rule

    return Suite(suite.name, tuple(map(changed, suite.rules)))


FLAG_SPELLINGS = ("true", "false", "TRUE", "FALSE")


def quarantine_replay(
    spark: SparkSession, base_dir: str, more_values: dict[str, Sequence[str]] | None = None, more_columns: Sequence[str] = ("thumbnail",)
) -> DataFrame:
    """Quarantined rows that pass once the rules are relaxed, ready to be loaded into bronze.

    ``more_values`` names further values for columns with a fixed set (by default other spellings of the flags), and
    ``more_columns`` columns that a file may have besides the usual ones. The rows are read back from the JSON
    text of their quarantine records, which keeps times to the millisecond. A batch that holds a file whose
    header is still wrong releases nothing."""
    values = dict.fromkeys(("is_video", "is_self"), FLAG_SPELLINGS) if more_values is None else more_values
    suite = with_more_values(read_suite(spark, base_dir), values)
    _, quarantine = bronze_from_tables(spark, base_dir)
    record = F.from_json("raw_data", LANDING_SCHEMA)
    rows = quarantine.select(F.col("gx_batch_id").cast("long").alias("batch_id"), record.alias("row")).select("row.*", "batch_id")

    needed = F.array(*map(F.lit, LANDING_COLUMNS))
    names = F.array_except(header_names(), F.array(*map(F.lit, more_columns)).cast("array<string>"))
    fits = F.coalesce((F.size(F.array_except(names, needed)) == 0) & (F.size(F.array_except(needed, names)) == 0), F.lit(False))
    batches = plan_micro_batches(read_table(spark, base_dir, "snapshot_files")).groupBy("batch_id").agg(F.bool_and(fits).alias("fits")).where("fits")
    return rows.join(batches, "batch_id", "left_semi").where(reasons(suite) == "").select(*LANDING_COLUMNS, "batch_id")
