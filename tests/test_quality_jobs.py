"""What must hold between the quality and history jobs and the tables they come from."""

import os
from dataclasses import replace

import pytest

from tests.compare import spark_rows
from tierflow.operators.quality import Suite
from tierflow.plans import gold_jobs, history_jobs, landing_jobs, quality_jobs
from tierflow.plans.bronze import read_suite
from tierflow.schemas import LANDING_COLUMNS


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df):
    return spark_rows(df)[1]


def test_editing_a_rule_changes_only_its_own_rows(spark, small):
    suite = read_suite(spark, small)
    before = rows(quality_jobs.declared_suite_report(spark, small))
    edits = {
        "expect_table_columns_to_match_set": {"column_set": ["post_id"]}, "expect_column_values_to_be_between": {"min_value": 0.9, "max_value": 1},
        "expect_column_values_to_match_strftime_format": {"strftime_format": "%Y/%m/%d"},
    }
    for kind, change in edits.items():
        rules = tuple(replace(r, kwargs={**r.kwargs, **change}) if r.rule_type == kind else r for r in suite.rules)
        after = rows(quality_jobs.declared_suite_report(spark, small, Suite(suite.name, rules)))
        changed = {r[2] for r in (before - after) + (after - before)}
        assert changed == {kind}


def test_nothing_is_released_without_a_rule_change(spark, small):
    assert quality_jobs.quarantine_replay(spark, small, {}, ()).count() == 0
    assert quality_jobs.quarantine_replay(spark, small).count() > 0


def test_bad_rows_have_reasons(spark, small):
    bad = landing_jobs.rule_flags(spark, small).where("bad").select("post_id", "source_file", "extracted_time")
    assert rows(quality_jobs.attach_violations(spark, small).select(*bad.columns)) == rows(bad)


def test_current_versions_are_the_current_state(spark, small):
    current = history_jobs.post_history(spark, small).where("is_current").select(*LANDING_COLUMNS)
    assert rows(current) == rows(gold_jobs.current_from_changes_job(spark, small).where("post_id IS NOT NULL").select(*LANDING_COLUMNS))
