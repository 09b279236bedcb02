"""Every job that has DuckDB SQL gives the same rows as that SQL."""

import pytest

from tests.compare import assert_same
from tierflow.plans import analytics, gold_jobs, history_jobs, landing_jobs, listing_jobs, quality_jobs, silver_jobs
from tierflow.plans.oracle import ORACLE_SQL

JOBS = {
    "landing_file_selection": landing_jobs.landing_file_selection,
    "micro_batch_plan": landing_jobs.micro_batch_plan,
    "header_column_check": landing_jobs.header_column_check,
    "audit_stamp": landing_jobs.audit_stamp,
    "rule_flags": landing_jobs.rule_flags,
    "validation_report": landing_jobs.validation_report_job,
    "route_valid_rows": landing_jobs.route_valid_rows,
    "quarantine_rows": landing_jobs.quarantine_rows,
    "quarantine_batch_table_level": landing_jobs.quarantine_batch_table_level,
    "validate_fail_open": landing_jobs.validate_fail_open,
    "quarantine_count_per_batch": landing_jobs.quarantine_count_per_batch,
    "quarantine_reason_breakdown": landing_jobs.quarantine_reason_breakdown,
    "cast_flags": landing_jobs.cast_flags,
    "parse_created_utc": landing_jobs.parse_created_utc,
    "duplicate_observations": landing_jobs.duplicate_observations,
    "latest_per_key": landing_jobs.latest_per_key,
    "split_by_ids": landing_jobs.split_by_ids_job,
    "attach_violations": quality_jobs.attach_violations,
    "declared_suite_report": quality_jobs.declared_suite_report,
    "quarantine_replay": quality_jobs.quarantine_replay,
    "post_history": history_jobs.post_history,
    "title_edit_log": history_jobs.title_edit_log,
    "posts_by_format": silver_jobs.posts_by_format,
    "merge_outcome_counts": silver_jobs.merge_outcome_counts,
    "late_file_overwrites": silver_jobs.late_file_overwrites,
    "silver_change_feed": silver_jobs.silver_change_feed,
    "merge_if_changed": silver_jobs.merge_if_changed,
    "merge_upsert": silver_jobs.merge_upsert,
    "change_capture": silver_jobs.change_capture,
    "classify_format": gold_jobs.classify_format_job,
    "fact_projection": gold_jobs.fact_projection_job,
    "filter_null_dimension_keys": gold_jobs.filter_null_dimension_keys,
    "distinct_members_per_commit": gold_jobs.distinct_members_per_commit,
    "gold_dimensions": gold_jobs.gold_dimensions,
    "latest_change_per_key": gold_jobs.latest_change_per_key_job,
    "fact_posts_by_format": gold_jobs.fact_posts_by_format,
    "current_from_changes": gold_jobs.current_from_changes_job,
    "state_as_of_version": gold_jobs.state_as_of_version,
    "silver_gold_divergence": gold_jobs.silver_gold_divergence,
    "author_leaderboard": gold_jobs.author_leaderboard,
    "flair_summary": gold_jobs.flair_summary,
    "domain_share": gold_jobs.domain_share,
    "foreach_batch_fanout": gold_jobs.foreach_batch_fanout_counts,
    "score_trajectory": analytics.score_trajectory,
    "top_posts_per_day": analytics.top_posts_per_day,
    "posting_hour_profile": analytics.posting_hour_profile,
    "post_lifetime": analytics.post_lifetime,
    "file_arrival_lag": analytics.file_arrival_lag,
    "strip_quotes": listing_jobs.strip_quotes_job,
    "epoch_to_string": listing_jobs.epoch_to_string,
    "normalize_punctuation": listing_jobs.normalize_punctuation_job,
    "collapse_whitespace": listing_jobs.collapse_whitespace_job,
    "listing_flatten": listing_jobs.listing_flatten,
    "row_to_json": landing_jobs.row_to_json_job,
    "skip_empty_batch": gold_jobs.skip_empty_batch,
    "listing_page_status": listing_jobs.listing_page_status,
}


def test_every_statement_has_a_job():
    assert set(ORACLE_SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql(spark, sf01, name):
    assert_same(JOBS[name](spark, sf01), ORACLE_SQL[name], sf01)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql_on_odd_rows(spark, data_root, name):
    import os

    odd = os.path.join(data_root, "odd")
    assert_same(JOBS[name](spark, odd), ORACLE_SQL[name], odd)
