"""Declarative data-quality rules as Column predicates.

A suite is an ordered list of rules. Each row rule yields a boolean Column that
is true when a row breaks it and is never NULL, so every row lands on exactly
one side of a split. All rules of a batch are evaluated in one pass over the
rows, with no collect and no shuffle; the per-rule report is one aggregate.

Rule kinds (by their declared type):

* ``expect_table_columns_to_match_set`` - table level: the column names equal a set.
* ``expect_column_values_to_not_be_null`` - the value is present.
* ``expect_column_values_to_match_strftime_format`` - a present value has
  exactly the padded form and names a real date-time.
* ``expect_column_values_to_be_in_set`` - a present value is one of the set.
* ``expect_column_values_to_be_between`` - a present value lies in [min, max]; NaN fails.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.casts import parse_utc_strict

TABLE_COLUMNS_MATCH_SET = "expect_table_columns_to_match_set"
NOT_NULL = "expect_column_values_to_not_be_null"
MATCH_STRFTIME = "expect_column_values_to_match_strftime_format"
IN_SET = "expect_column_values_to_be_in_set"
BETWEEN = "expect_column_values_to_be_between"

# Columns that a stage adds before it checks a batch; declared column sets name them too.
STAGE_COLUMNS = ("load_time", "_dq_batch_id")

TABLE_LEVEL_REASON = "Table-level Error"
REASON_SEPARATOR = "; "


class SuiteNotFound(LookupError):
    """No rule suite is declared for a table."""


@dataclass(frozen=True)
class Rule:
    rule_no: int
    rule_type: str
    column: str | None
    kwargs: dict = field(default_factory=dict, hash=False, compare=False)

    @property
    def label(self) -> str:
        """How the rule is named in quarantine reasons: ``[column] rule_type``."""
        return f"[{self.column or 'Table'}] {self.rule_type}"

    @property
    def is_table_level(self) -> bool:
        return self.rule_type == TABLE_COLUMNS_MATCH_SET

    def breaks(self) -> Column:
        """True when a row breaks this row rule; never NULL."""
        c = F.col(self.column)
        if self.rule_type == NOT_NULL:
            broken = c.isNull()
        elif self.rule_type == MATCH_STRFTIME:
            broken = c.isNotNull() & parse_utc_strict(c, self.kwargs["strftime_format"]).isNull()
        elif self.rule_type == IN_SET:
            broken = c.isNotNull() & ~c.isin(list(self.kwargs["value_set"]))
        elif self.rule_type == BETWEEN:
            lo, hi = self.kwargs.get("min_value"), self.kwargs.get("max_value")
            out = F.isnan(c)
            if lo is not None:
                out = out | (c < F.lit(lo))
            if hi is not None:
                out = out | (c > F.lit(hi))
            broken = c.isNotNull() & out
        else:
            raise ValueError(f"unknown rule type {self.rule_type!r}")
        return F.coalesce(broken, F.lit(False))

    def table_passes(self, columns: Iterable[str], ignore: Sequence[str] = ()) -> bool:
        """Table-level check against a column list (helper columns in ``ignore``)."""
        expected = set(self.kwargs.get("column_set", [])) - set(ignore)
        present = set(columns) - set(ignore)
        if self.kwargs.get("exact_match", True):
            return present == expected
        return expected <= present


    def names_break(self, names: Column) -> Column:
        """``table_passes`` the other way round, for a column of header names (an array, not NULL); the stage's own columns count as there."""
        present = F.array_union(names, F.array(*map(F.lit, STAGE_COLUMNS)))
        expected = F.array(*map(F.lit, self.kwargs.get("column_set", []))).cast("array<string>")
        broken = F.size(F.array_except(expected, present)) > 0
        return broken | (F.size(F.array_except(present, expected)) > 0) if self.kwargs.get("exact_match", True) else broken


@dataclass(frozen=True)
class Suite:
    name: str
    rules: tuple[Rule, ...]

    @property
    def row_rules(self) -> tuple[Rule, ...]:
        return tuple(r for r in self.rules if not r.is_table_level)

    @property
    def table_rules(self) -> tuple[Rule, ...]:
        return tuple(r for r in self.rules if r.is_table_level)


def suite_name_for(table_name: str) -> str:
    """A table's suite is found by the name ``<table>_suite``."""
    return f"{table_name}_suite"


def suite_from_dict(doc: dict) -> Suite:
    """Suite from its JSON form ``{"name", "expectations": [{"type", "kwargs"}]}``."""
    rules = []
    for i, exp in enumerate(doc.get("expectations", []), start=1):
        kwargs = dict(exp.get("kwargs", {}))
        rules.append(Rule(i, exp["type"], kwargs.get("column"), kwargs))
    return Suite(doc["name"], tuple(rules))


def load_suite(rule_suites: DataFrame, suite_name: str) -> Suite:
    """Read one suite from a rule table (``suite_name, rule_no, rule_type,
    column_name, kwargs``). Suites are small declarations, so the matching
    rows are brought to the Spark driver. Raises ``SuiteNotFound`` if there are none."""
    rows = (
        rule_suites.where(F.col("suite_name") == F.lit(suite_name))
        .select("rule_no", "rule_type", "column_name", "kwargs")
        .dropDuplicates(["rule_no"])
        .collect()
    )
    if not rows:
        raise SuiteNotFound(suite_name)
    rules = sorted(
        (Rule(int(r["rule_no"]), r["rule_type"], kwargs.get("column", r["column_name"]), kwargs) for r in rows for kwargs in [json.loads(r["kwargs"] or "{}")]),
        key=lambda r: r.rule_no,
    )
    return Suite(suite_name, tuple(rules))


def flag_column_name(rule: Rule) -> str:
    return f"fail_{rule.column}"


def with_rule_flags(df: DataFrame, suite: Suite) -> DataFrame:
    """Add one ``fail_<column>`` boolean per row rule and ``bad`` (any of them)."""
    flags = {flag_column_name(r): r.breaks() for r in suite.row_rules}
    out = df.withColumns(flags)
    bad = F.lit(False)
    for name in flags:
        bad = bad | F.col(name)
    return out.withColumn("bad", bad)


def reasons(suite: Suite) -> Column:
    """The labels of the rules a row breaks, in suite order, joined by ``"; "``;
    empty when it breaks none."""
    labels = F.array(*[F.when(r.breaks(), F.lit(r.label)) for r in suite.row_rules])
    return F.array_join(F.array_compact(labels), REASON_SEPARATOR)


def reason_count(suite: Suite) -> Column:
    total = F.lit(0)
    for r in suite.row_rules:
        total = total + r.breaks().cast("int")
    return total


def validation_report(batches: DataFrame, suite: Suite, batch_col: str = "batch_id") -> DataFrame:
    """Per batch and row rule: rows breaking it, the rule's success, and the
    batch's overall success. One aggregate pass for all rules, then unpivot."""
    rules = suite.row_rules
    agg = batches.groupBy(batch_col).agg(*[F.count_if(r.breaks()).alias(f"r{r.rule_no}") for r in rules])
    stacked = agg.select(
        batch_col,
        F.explode(F.array(*[
            F.struct(F.lit(r.rule_no).alias("rule_no"), F.lit(r.label).alias("rule_label"), F.col(f"r{r.rule_no}").alias("failed_rows"))
            for r in rules
        ])).alias("r"),
    ).select(batch_col, "r.rule_no", "r.rule_label", "r.failed_rows")
    stacked = stacked.withColumn("success", F.col("failed_rows") == F.lit(0))
    from pyspark.sql import Window

    return stacked.withColumn("batch_success", F.bool_and("success").over(Window.partitionBy(batch_col)))


def header_report(files: DataFrame, suite: Suite, batch_col: str = "batch_id") -> DataFrame:
    """Per batch and table-level rule, ``failed``: how many of its files break it. ``files`` has a row per file, with its header's ``names``."""
    counts = F.array(*(F.struct(F.lit(r.rule_no).alias("rule_no"), F.count_if(r.names_break(F.col("names"))).alias("failed")) for r in suite.table_rules))
    if not suite.table_rules:
        return files.groupBy(batch_col).agg(F.array().cast("array<struct<rule_no: int, failed: long>>").alias("rules"))
    return files.groupBy(batch_col).agg(counts.alias("rules"))


def suite_report(rows: DataFrame, files: DataFrame, suite: Suite, batch_col: str = "batch_id") -> DataFrame:
    """Per batch and rule: files or rows that break it, and whether none does. ``files`` comes from ``header_report`` and lists
    all batches, those without rows too. Each rule is counted on its own."""
    counts = [F.struct(F.lit(r.rule_no).alias("rule_no"), F.count_if(r.breaks()).alias("failed")) for r in suite.row_rules]
    kind = "array<struct<rule_no: int, failed: long>>"
    counted = rows.groupBy(batch_col).agg(F.array(*counts).cast(kind).alias("row_rules"))
    none = F.array(*(F.struct(F.lit(r.rule_no).alias("rule_no"), F.lit(0).cast("long").alias("failed")) for r in suite.row_rules)).cast(kind)
    both = files.join(counted, batch_col, "left").select(batch_col, F.explode(F.concat("rules", F.coalesce("row_rules", none))).alias("rule"))
    types = F.create_map(*(x for r in suite.rules for x in (F.lit(r.rule_no), F.lit(r.rule_type))))
    of_table = F.col("rule.rule_no").isin([r.rule_no for r in suite.table_rules])
    return both.select(
        F.col(batch_col).cast("long").alias(batch_col), "rule.rule_no", types[F.col("rule.rule_no")].alias("rule_type"),
        F.when(of_table, F.col("rule.failed")).alias("failed_files"), F.when(~of_table, F.col("rule.failed")).alias("failed_rows"), (F.col("rule.failed") == 0).alias("success"),
    )


def split_by_ids(df: DataFrame, ids: DataFrame, id_col: str = "row_id") -> tuple[DataFrame, DataFrame]:
    """(in, out): rows whose id appears in ``ids`` and rows whose id does not.
    Semi and anti joins, so duplicate ids in ``ids`` never duplicate rows."""
    keys = ids.select(id_col)
    return df.join(keys, id_col, "left_semi"), df.join(keys, id_col, "left_anti")


def violations_table(df: DataFrame, suite: Suite, id_col: str = "row_id") -> DataFrame:
    """One ``(row id, reason)`` row per rule a row breaks."""
    pairs = F.array(*[F.when(r.breaks(), F.struct(F.lit(r.rule_no).alias("rule_no"), F.lit(r.label).alias("reason"))) for r in suite.row_rules])
    return df.select(id_col, F.explode(F.array_compact(pairs)).alias("v")).select(id_col, "v.rule_no", "v.reason")


def reasons_per_row(violations: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Each row's reasons in rule order, joined with ``"; "``, and their number, ``violations``."""
    return violations.groupBy(id_col).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rule_no", "reason"))), lambda s: s["reason"]), REASON_SEPARATOR).alias("violated_rules"),
        F.count("*").alias("violations"),
    )
