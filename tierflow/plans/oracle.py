"""DuckDB SQL stating what jobs return, over the same tables registered as
views under their names. Tests run each statement and compare it with the
job's Spark result.

The statements are built from shared fragments: landing batches, the landing
row rules, the silver merge replay (a recursive fold per post), and the
change-feed winners. They restate the semantics directly, row by row, and
share no code with the Spark jobs.
"""

from __future__ import annotations

RUN_TIME = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"

LANDING_COLS = [
    "post_id", "title", "author", "score", "upvote_ratio", "comments", "flair", "is_video", "is_self",
    "domain", "url", "created_utc", "selftext", "extracted_time",
]
SNAPSHOT_COLS = LANDING_COLS + ["source_file"]
SILVER_COLS = [
    "post_id", "title", "author", "score", "upvote_ratio", "comments", "flair", "is_video", "is_self",
    "domain", "url", "created_utc", "selftext", "extracted_time", "load_time", "update_time",
]
CHANGE_COLS = SILVER_COLS + ["_change_type", "_commit_version", "_commit_timestamp"]
FACT_COLS = [
    "post_id", "title", "author", "score", "upvote_ratio", "comments", "flair", "domain", "format", "url",
    "created_utc", "selftext", "extracted_time", "update_time",
]


def _cols(cols, prefix=""):
    return ", ".join(f"{prefix}{c}" for c in cols)


def _asc(cols):
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


# --- landing files and batches ------------------------------------------------

PICKED = "ends_with(file_name, '.csv') AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')"

PLAN_CTE = f"""plan AS (
  SELECT path, file_name, arrived_at, header,
         row_number() OVER (ORDER BY arrived_at ASC NULLS LAST, path) - 1 AS files_before
  FROM snapshot_files WHERE {PICKED}),
plan_b AS (SELECT *, CAST(files_before // 10 AS BIGINT) AS batch_id FROM plan),
landing AS (
  SELECT {_cols(LANDING_COLS, 's.')}, p.batch_id
  FROM post_snapshots s JOIN plan_b p ON s.source_file = p.file_name)"""

HEADER_NAMES = "coalesce(string_split(CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) ELSE header END, ','), []::VARCHAR[])"
EXPECTED_LIST = "[" + ", ".join(f"'{c}'" for c in LANDING_COLS) + "]"
HEADER_MISSING = f"list_sort(list_distinct(list_filter({EXPECTED_LIST}, lambda x: NOT list_contains({HEADER_NAMES}, x))))"
HEADER_EXTRA = f"list_sort(list_distinct(list_filter({HEADER_NAMES}, lambda x: NOT list_contains({EXPECTED_LIST}, x))))"
HEADER_PASSES = f"(header IS NOT NULL AND len({HEADER_MISSING}) = 0 AND len({HEADER_EXTRA}) = 0)"

BATCH_OK_CTE = f"""batch_ok AS (SELECT batch_id, bool_and({HEADER_PASSES}) AS ok FROM plan_b GROUP BY batch_id)"""

# --- landing row rules, in suite order -----------------------------------------

STRICT_TS = "regexp_full_match(created_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"
PARSED_CREATED = f"CASE WHEN {STRICT_TS} THEN timezone('UTC', try_strptime(created_utc, '%Y-%m-%d %H:%M:%S')) END"
RULES = [
    ("post_id", "expect_column_values_to_not_be_null", "(post_id IS NULL)"),
    ("title", "expect_column_values_to_not_be_null", "(title IS NULL)"),
    ("created_utc", "expect_column_values_to_match_strftime_format", f"(created_utc IS NOT NULL AND ({PARSED_CREATED}) IS NULL)"),
    ("is_video", "expect_column_values_to_be_in_set", "(is_video IS NOT NULL AND is_video NOT IN ('True', 'False'))"),
    ("is_self", "expect_column_values_to_be_in_set", "(is_self IS NOT NULL AND is_self NOT IN ('True', 'False'))"),
    ("upvote_ratio", "expect_column_values_to_be_between", "(upvote_ratio IS NOT NULL AND (isnan(upvote_ratio) OR upvote_ratio < 0 OR upvote_ratio > 1))"),
]
REASONS = "concat_ws('; ', " + ", ".join(f"CASE WHEN {p} THEN '[{c}] {t}' END" for c, t, p in RULES) + ")"
ANY_BAD = "(" + " OR ".join(p for _, _, p in RULES) + ")"
N_REASONS = "(" + " + ".join(f"CAST({p} AS INT)" for _, _, p in RULES) + ")"

# --- silver replay -----------------------------------------------------------------

TYPED_COLS = """post_id, title, author, score, upvote_ratio, comments, flair,
    CASE is_video WHEN 'True' THEN true WHEN 'False' THEN false END AS is_video,
    CASE is_self WHEN 'True' THEN true WHEN 'False' THEN false END AS is_self,
    domain, url, """ + PARSED_CREATED + f""" AS created_utc, selftext, extracted_time,
    {RUN_TIME} AS load_time, {RUN_TIME} AS update_time"""

DIFFER = "(coalesce(s.score <> f.hs, false) OR coalesce(s.comments <> f.hc, false) OR coalesce(s.upvote_ratio <> f.hu, false))"

SILVER_FOLD = f"""typed AS (SELECT {TYPED_COLS}, batch_id FROM bronze),
win AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id, batch_id
      ORDER BY extracted_time DESC NULLS LAST, {_asc(LANDING_COLS)}) AS rn FROM typed) WHERE rn = 1),
seq AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY batch_id) AS k FROM win WHERE post_id IS NOT NULL),
fold(post_id, k, batch_id, hs, hc, hu, outcome) AS (
  SELECT post_id, k, batch_id, score, comments, upvote_ratio, 'insert' FROM seq WHERE k = 1
  UNION ALL
  SELECT s.post_id, s.k, s.batch_id,
         CASE WHEN {DIFFER} THEN s.score ELSE f.hs END,
         CASE WHEN {DIFFER} THEN s.comments ELSE f.hc END,
         CASE WHEN {DIFFER} THEN s.upvote_ratio ELSE f.hu END,
         CASE WHEN {DIFFER} THEN 'update' ELSE 'unchanged' END
  FROM fold f JOIN seq s ON s.post_id = f.post_id AND s.k = f.k + 1),
last_applied AS (SELECT post_id, max(batch_id) AS b FROM fold WHERE outcome <> 'unchanged' GROUP BY post_id),
final AS (SELECT w.* FROM win w JOIN last_applied a ON w.post_id = a.post_id AND w.batch_id = a.b)"""

SILVER_CTE = f"""{PLAN_CTE},
{BATCH_OK_CTE},
bronze AS (SELECT l.* FROM landing l JOIN batch_ok b USING (batch_id) WHERE b.ok AND NOT {ANY_BAD}),
{SILVER_FOLD}"""

SILVER_FEED_CTE = f"""{SILVER_CTE},
applied AS (SELECT w.*, f.outcome, lag(w.batch_id) OVER (PARTITION BY w.post_id ORDER BY w.batch_id) AS prev_b
  FROM win w JOIN fold f ON w.post_id = f.post_id AND w.batch_id = f.batch_id WHERE f.outcome <> 'unchanged'),
feed AS (
  SELECT {_cols(SILVER_COLS)}, CASE WHEN outcome = 'insert' THEN 'insert' ELSE 'update_postimage' END AS _change_type,
    batch_id AS _commit_version, {RUN_TIME} AS _commit_timestamp FROM applied
  UNION ALL
  SELECT {_cols(SILVER_COLS, 'p.')}, 'update_preimage', a.batch_id, {RUN_TIME}
  FROM applied a JOIN applied p ON a.post_id = p.post_id AND a.prev_b = p.batch_id WHERE a.outcome = 'update')"""

FORMAT = "CASE WHEN coalesce(is_self, false) THEN 'text' WHEN coalesce(is_video, false) THEN 'video' ELSE 'Others' END"

# --- change feed ---------------------------------------------------------------------

WINS_CTE = f"""wins AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY _commit_version, post_id
      ORDER BY extracted_time DESC NULLS LAST, (_change_type = 'update_postimage') DESC, {_asc(CHANGE_COLS)}) AS rn
  FROM state_changes) WHERE rn = 1),
fact_rows AS (
  SELECT w.* FROM wins w JOIN (SELECT post_id, max(_commit_version) AS v FROM wins WHERE post_id IS NOT NULL GROUP BY post_id) m
    ON w.post_id = m.post_id AND w._commit_version = m.v
  UNION ALL SELECT * FROM wins WHERE post_id IS NULL),
fact AS (SELECT post_id, title, author, score, upvote_ratio, comments, flair, domain, {FORMAT} AS format, url,
                created_utc, selftext, extracted_time, _commit_timestamp AS update_time FROM fact_rows),
cur AS (SELECT * FROM fact WHERE post_id IS NOT NULL)"""

CURRENT_CTE = f"""images AS (SELECT * FROM state_changes WHERE _change_type <> 'update_preimage'),
latest_img AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id
      ORDER BY _commit_version DESC NULLS LAST, (_change_type = 'update_postimage') DESC, {_asc(CHANGE_COLS)}) AS rn
  FROM images WHERE post_id IS NOT NULL) WHERE rn = 1),
state AS (SELECT {_cols(SILVER_COLS)} FROM latest_img WHERE _change_type <> 'delete'
          UNION ALL SELECT {_cols(SILVER_COLS)} FROM images WHERE post_id IS NULL)"""

DIMS_CTE = """dims AS (
  SELECT 'author' AS dimension, author AS member, max(_commit_timestamp) AS update_time FROM state_changes WHERE author IS NOT NULL GROUP BY author
  UNION ALL SELECT 'flair', flair, max(_commit_timestamp) FROM state_changes WHERE flair IS NOT NULL GROUP BY flair
  UNION ALL SELECT 'domain', domain, max(_commit_timestamp) FROM state_changes WHERE domain IS NOT NULL GROUP BY domain)"""

# --- merges into the given state table ----------------------------------------------

SOURCE_CTE = f"""src0 AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY extracted_time DESC NULLS LAST, {_asc(SNAPSHOT_COLS)}) AS rn
  FROM post_snapshots WHERE post_id IS NOT NULL) WHERE rn = 1),
src AS (SELECT {TYPED_COLS} FROM src0),
tgt AS (SELECT {_cols(SILVER_COLS)} FROM post_state),
m AS (SELECT s.post_id, bool_or(coalesce(s.score <> t.score, false) OR coalesce(s.comments <> t.comments, false)
         OR coalesce(s.upvote_ratio <> t.upvote_ratio, false)) AS differ
  FROM src s JOIN tgt t ON s.post_id = t.post_id GROUP BY s.post_id),
plan_m AS (SELECT s.*, m.post_id IS NOT NULL AS matched, coalesce(m.differ, false) AS differ
  FROM src s LEFT JOIN m ON s.post_id = m.post_id)"""


def _json_value(c: str) -> str:
    """A bronze column as the JSON value Spark's to_json writes for it."""
    if c == "upvote_ratio":
        return "CASE WHEN isnan(upvote_ratio) THEN to_json('NaN') ELSE to_json(upvote_ratio) END"
    if c == "extracted_time":
        return "strftime(timezone('UTC', extracted_time), '%Y-%m-%dT%H:%M:%S.%g') || 'Z'"
    if c == "load_time":
        return "'2026-03-01T00:00:00.000Z'"
    return c


RAW_DATA = (
    "CAST(json_merge_patch('{}', json_object("
    + ", ".join(f"'{c}', {_json_value(c)}" for c in LANDING_COLS + ["load_time"])
    + ")) AS VARCHAR)"
)


KIDS_CTE = """kids AS (
  SELECT page_id, fetched_at, CAST(k.i - 1 AS INT) AS position, k.c AS c
  FROM (SELECT page_id, fetched_at, CAST(json_extract(body, '$.data.children') AS JSON[]) AS ch FROM listing_pages
        WHERE http_status = 200 AND json_valid(body) AND json_extract(body, '$.data.children') IS NOT NULL) p,
       LATERAL (SELECT unnest(p.ch) AS c, generate_subscripts(p.ch, 1) AS i) k),
vals AS (SELECT page_id, position, 'title' AS field, json_extract_string(c, '$.data.title') AS value FROM kids
         UNION ALL SELECT page_id, position, 'selftext', json_extract_string(c, '$.data.selftext') FROM kids)"""

UNICODE_SPACE = "[\\t\\n\\x0b\\f\\r \\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+"


ROW_JSON = (
    "CAST(json_merge_patch('{}', json_object("
    + ", ".join(f"'{c}', {_json_value(c)}" for c in LANDING_COLS)
    + ")) AS VARCHAR)"
)


def _q(*parts: str) -> str:
    return "\n".join(parts)


ORACLE_SQL: dict[str, str] = {
    "landing_file_selection": f"SELECT path, file_name, arrived_at FROM snapshot_files WHERE {PICKED}",
    "micro_batch_plan": f"WITH {PLAN_CTE} SELECT path, batch_id, CAST(files_before AS BIGINT) AS files_before FROM plan_b",
    "header_column_check": f"SELECT path, {HEADER_PASSES} AS passes, {HEADER_MISSING} AS missing, {HEADER_EXTRA} AS extra FROM snapshot_files WHERE {PICKED}",
    "audit_stamp": f"""WITH {PLAN_CTE}
SELECT {_cols(LANDING_COLS)}, {RUN_TIME} + to_seconds(batch_id) AS load_time, batch_id FROM landing""",
    "rule_flags": "SELECT post_id, source_file, extracted_time, "
    + ", ".join(f"{p} AS fail_{c}" for c, _, p in RULES)
    + f", {ANY_BAD} AS bad FROM post_snapshots",
    "validation_report": f"""WITH {PLAN_CTE},
per AS (SELECT batch_id, """ + ", ".join(f"count(*) FILTER (WHERE {p}) AS r{i + 2}" for i, (_, _, p) in enumerate(RULES)) + """ FROM landing GROUP BY batch_id),
st AS (""" + " UNION ALL ".join(
        f"SELECT batch_id, {i + 2} AS rule_no, '[{c}] {t}' AS rule_label, CAST(r{i + 2} AS BIGINT) AS failed_rows FROM per"
        for i, (c, t, _) in enumerate(RULES)
    ) + """)
SELECT batch_id, rule_no, rule_label, failed_rows, failed_rows = 0 AS success,
       bool_and(failed_rows = 0) OVER (PARTITION BY batch_id) AS batch_success FROM st""",
    "quarantine_rows": f"""WITH {PLAN_CTE}
SELECT 'posts_bronze' AS table_name, CAST(batch_id AS VARCHAR) AS gx_batch_id, {REASONS} AS violated_rules,
       {RAW_DATA} AS raw_data, {RUN_TIME} AS ingestion_time FROM landing WHERE {ANY_BAD}""",
    "quarantine_batch_table_level": f"""WITH {PLAN_CTE}, {BATCH_OK_CTE}
SELECT 'posts_bronze' AS table_name, CAST(batch_id AS VARCHAR) AS gx_batch_id, 'Table-level Error' AS violated_rules,
       {RAW_DATA} AS raw_data, {RUN_TIME} AS ingestion_time FROM landing JOIN batch_ok USING (batch_id) WHERE NOT ok""",
    "route_valid_rows": f"WITH {PLAN_CTE} SELECT {_cols(LANDING_COLS)}, batch_id FROM landing WHERE NOT {ANY_BAD}",
    "validate_fail_open": f"WITH {PLAN_CTE} SELECT {_cols(LANDING_COLS)}, batch_id FROM landing",
    "quarantine_count_per_batch": f"""WITH {PLAN_CTE}
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE {N_REASONS} >= 1) AS quarantined,
       count(*) FILTER (WHERE {N_REASONS} >= 2) AS multi_reason FROM landing GROUP BY batch_id""",
    "quarantine_reason_breakdown": f"""SELECT CAST(timezone('UTC', extracted_time) AS DATE) AS day, {REASONS} AS violated_rules, count(*) AS rows
FROM post_snapshots WHERE {ANY_BAD} GROUP BY ALL""",
    "cast_flags": """SELECT post_id, source_file, extracted_time,
  CASE WHEN lower(trim(is_video)) IN ('true','t','yes','y','1') THEN true WHEN lower(trim(is_video)) IN ('false','f','no','n','0') THEN false END AS is_video,
  CASE WHEN lower(trim(is_self)) IN ('true','t','yes','y','1') THEN true WHEN lower(trim(is_self)) IN ('false','f','no','n','0') THEN false END AS is_self
FROM post_snapshots""",
    "parse_created_utc": f"SELECT post_id, source_file, extracted_time, created_utc AS raw, {PARSED_CREATED} AS created_ts FROM post_snapshots",
    "duplicate_observations": f"""SELECT post_id, source_file, extracted_time, count(*) AS copies
FROM post_snapshots GROUP BY {_cols(SNAPSHOT_COLS)} HAVING count(*) > 1""",
    "latest_per_key": f"""SELECT {_cols(SNAPSHOT_COLS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, post_id ORDER BY extracted_time DESC NULLS LAST, {_asc(SNAPSHOT_COLS)}) AS rn
  FROM post_snapshots) WHERE rn = 1""",
    "split_by_ids": f"""SELECT row_number() OVER (ORDER BY source_file ASC NULLS FIRST, extracted_time ASC NULLS FIRST, post_id ASC NULLS FIRST,
    {_asc([c for c in LANDING_COLS if c not in ('post_id', 'extracted_time')])}) - 1 AS row_id,
  post_id, CASE WHEN {ANY_BAD} THEN 'in' ELSE 'out' END AS side FROM post_snapshots""",
    "attach_violations": f"SELECT {_cols(SNAPSHOT_COLS)}, {REASONS} AS violated_rules, CAST({N_REASONS} AS BIGINT) AS violations FROM post_snapshots WHERE {ANY_BAD}",
    "declared_suite_report": f"""WITH {PLAN_CTE},
r AS (SELECT DISTINCT rule_no, rule_type, CAST(json_extract(kwargs, '$.column_set') AS VARCHAR[]) AS cols FROM rule_suites WHERE suite_name = 'posts_bronze_suite'),
f AS (SELECT batch_id, list_sort(list_distinct({HEADER_NAMES} || ['load_time', '_dq_batch_id'])) AS names FROM plan_b),
tab AS (SELECT batch_id, rule_no, rule_type, CAST(count(*) FILTER (WHERE names <> list_sort(list_distinct(cols))) AS BIGINT) AS n FROM f, r WHERE cols IS NOT NULL GROUP BY ALL),
per AS (SELECT batch_id, """ + ", ".join(f"count(*) FILTER (WHERE {p}) AS r{i + 2}" for i, (_, _, p) in enumerate(RULES)) + """ FROM landing GROUP BY batch_id),
allb AS (SELECT DISTINCT batch_id FROM plan_b)
SELECT batch_id, CAST(rule_no AS INT) AS rule_no, rule_type, n AS failed_files, CAST(NULL AS BIGINT) AS failed_rows, n = 0 AS success FROM tab
""" + "".join(f"UNION ALL SELECT batch_id, {i + 2}, '{t}', NULL, coalesce(r{i + 2}, 0), coalesce(r{i + 2}, 0) = 0 FROM allb LEFT JOIN per USING (batch_id)\n" for i, (_, t, _) in enumerate(RULES)),
    "quarantine_replay": f"""WITH {PLAN_CTE}, {BATCH_OK_CTE},
fits AS (SELECT batch_id, bool_and(header IS NOT NULL AND len({HEADER_MISSING}) = 0 AND len(list_filter({HEADER_EXTRA}, lambda x: x <> 'thumbnail')) = 0) AS fits
  FROM plan_b GROUP BY batch_id)
SELECT {_cols(LANDING_COLS[:-1])}, date_trunc('millisecond', extracted_time) AS extracted_time, batch_id
FROM landing JOIN batch_ok USING (batch_id) JOIN fits USING (batch_id)
WHERE fits AND (NOT ok OR {ANY_BAD}) AND NOT {ANY_BAD.replace("('True', 'False')", "('True', 'False', 'true', 'false', 'TRUE', 'FALSE')")}""",
    # history
    "post_history": f"""WITH c AS (SELECT *, CASE _change_type WHEN 'insert' THEN 0 WHEN 'delete' THEN 2 ELSE 1 END AS step
  FROM state_changes WHERE post_id IS NOT NULL AND _change_type <> 'update_preimage'),
v AS (SELECT *, lead(_commit_timestamp) OVER w AS valid_to, lead(step) OVER w IS NULL AS is_current,
    count(*) FILTER (WHERE step <> 2) OVER (PARTITION BY post_id ORDER BY _commit_version, step ROWS UNBOUNDED PRECEDING) AS version_no
  FROM c WINDOW w AS (PARTITION BY post_id ORDER BY _commit_version, step))
SELECT {_cols(LANDING_COLS)}, version_no, _commit_timestamp AS valid_from, valid_to, is_current FROM v WHERE step <> 2""",
    "title_edit_log": _q(
        f"WITH RECURSIVE {SILVER_CTE},",
        f"""obs AS (SELECT {_cols(LANDING_COLS)}, min(batch_id) AS batch_id FROM bronze WHERE extracted_time IS NOT NULL GROUP BY {_cols(LANDING_COLS)}),
o AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY extracted_time, {_asc(LANDING_COLS[1:-1])}) AS i FROM obs),
pairs AS (SELECT n.post_id, n.extracted_time, n.batch_id, unnest([
    {{'field': 'title', 'old_value': p.title, 'new_value': n.title}}, {{'field': 'flair', 'old_value': p.flair, 'new_value': n.flair}},
    {{'field': 'selftext', 'old_value': p.selftext, 'new_value': n.selftext}}]) AS e
  FROM o n JOIN o p ON n.post_id = p.post_id AND n.i = p.i + 1
  WHERE NOT (coalesce(n.score <> p.score, false) OR coalesce(n.comments <> p.comments, false) OR coalesce(n.upvote_ratio <> p.upvote_ratio, false))),
edits AS (SELECT * FROM pairs WHERE e.old_value IS DISTINCT FROM e.new_value),
held AS (SELECT d.post_id, d.batch_id, max(f.batch_id) AS b FROM (SELECT DISTINCT post_id, batch_id FROM edits) d
  JOIN fold f ON f.post_id = d.post_id AND f.batch_id <= d.batch_id AND f.outcome <> 'unchanged' GROUP BY ALL)
SELECT x.post_id, x.extracted_time, x.e.field AS field, x.e.old_value AS old_value, x.e.new_value AS new_value, x.batch_id
FROM edits x JOIN held h ON x.post_id = h.post_id AND x.batch_id = h.batch_id JOIN win w ON w.post_id = h.post_id AND w.batch_id = h.b
WHERE x.e.new_value IS DISTINCT FROM CASE x.e.field WHEN 'title' THEN w.title WHEN 'flair' THEN w.flair ELSE w.selftext END""",
    ),
    # silver
    "posts_by_format": _q(f"WITH RECURSIVE {SILVER_CTE}", f"SELECT {FORMAT} AS format, count(*) AS posts, sum(score) AS total_score FROM final GROUP BY 1"),
    "merge_outcome_counts": _q(
        f"WITH RECURSIVE {SILVER_CTE},",
        """per AS (SELECT batch_id, count(*) FILTER (WHERE outcome = 'insert') AS inserts,
    count(*) FILTER (WHERE outcome = 'update') AS updates, count(*) FILTER (WHERE outcome = 'unchanged') AS unchanged
  FROM fold GROUP BY batch_id),
allb AS (SELECT DISTINCT batch_id FROM plan_b)
SELECT a.batch_id, coalesce(inserts, 0) AS inserts, coalesce(updates, 0) AS updates, coalesce(unchanged, 0) AS unchanged,
  CAST(sum(coalesce(inserts, 0)) OVER (ORDER BY a.batch_id) AS BIGINT) AS silver_rows
FROM allb a LEFT JOIN per p USING (batch_id)""",
    ),
    "late_file_overwrites": _q(
        f"WITH RECURSIVE {SILVER_CTE},",
        """applied AS (SELECT w.post_id, w.batch_id, w.extracted_time FROM win w JOIN fold f
   ON w.post_id = f.post_id AND w.batch_id = f.batch_id WHERE f.outcome <> 'unchanged')
SELECT post_id, arg_max(extracted_time, batch_id) AS final_extracted_time, max(extracted_time) AS max_held_extracted_time
FROM applied GROUP BY post_id HAVING arg_max(extracted_time, batch_id) < max(extracted_time)""",
    ),
    "silver_change_feed": f"WITH RECURSIVE {SILVER_FEED_CTE} SELECT * FROM feed",
    "merge_if_changed": _q(
        f"WITH {SOURCE_CTE},",
        f"""applied AS (SELECT {_cols(SILVER_COLS)} FROM plan_m WHERE NOT matched OR differ)
SELECT * FROM tgt WHERE post_id IS NULL OR post_id NOT IN (SELECT post_id FROM applied)
UNION ALL SELECT * FROM applied""",
    ),
    "merge_upsert": _q(
        f"WITH {SOURCE_CTE}",
        "SELECT * FROM tgt WHERE post_id IS NULL OR post_id NOT IN (SELECT post_id FROM src) UNION ALL SELECT * FROM src",
    ),
    "change_capture": _q(
        f"WITH {SOURCE_CTE}",
        f"""SELECT {_cols(SILVER_COLS)}, 'insert' AS _change_type, CAST(1 AS BIGINT) AS _commit_version, {RUN_TIME} AS _commit_timestamp FROM plan_m WHERE NOT matched
UNION ALL SELECT {_cols(SILVER_COLS)}, 'update_postimage', 1, {RUN_TIME} FROM plan_m WHERE matched AND differ
UNION ALL SELECT {_cols(SILVER_COLS, 't.')}, 'update_preimage', 1, {RUN_TIME} FROM tgt t WHERE t.post_id IN (SELECT post_id FROM plan_m WHERE matched AND differ)""",
    ),
    # gold and the change feed
    "classify_format": f"SELECT post_id, _commit_version, _change_type, {FORMAT} AS format FROM state_changes",
    "fact_projection": f"""SELECT post_id, title, author, score, upvote_ratio, comments, flair, domain, {FORMAT} AS format, url,
  created_utc, selftext, extracted_time, _commit_timestamp AS update_time FROM state_changes""",
    "filter_null_dimension_keys": """SELECT 'author' AS dimension, author AS member, _commit_version, post_id FROM state_changes WHERE author IS NOT NULL
UNION ALL SELECT 'flair', flair, _commit_version, post_id FROM state_changes WHERE flair IS NOT NULL
UNION ALL SELECT 'domain', domain, _commit_version, post_id FROM state_changes WHERE domain IS NOT NULL""",
    "distinct_members_per_commit": """SELECT DISTINCT _commit_version AS commit_version, 'author' AS dimension, author AS member, _commit_timestamp AS update_time FROM state_changes WHERE author IS NOT NULL
UNION ALL SELECT DISTINCT _commit_version, 'flair', flair, _commit_timestamp FROM state_changes WHERE flair IS NOT NULL
UNION ALL SELECT DISTINCT _commit_version, 'domain', domain, _commit_timestamp FROM state_changes WHERE domain IS NOT NULL""",
    "gold_dimensions": f"WITH {DIMS_CTE} SELECT * FROM dims",
    "latest_change_per_key": f"WITH {WINS_CTE} SELECT {_cols(CHANGE_COLS)} FROM wins",
    "fact_posts_by_format": f"""WITH {WINS_CTE}
SELECT format, count(*) AS posts, sum(score) AS total_score, sum(comments) AS total_comments,
       count(*) FILTER (WHERE post_id IS NULL) AS null_key_rows FROM fact GROUP BY format""",
    "current_from_changes": f"WITH {CURRENT_CTE} SELECT * FROM state",
    "state_as_of_version": f"""WITH vv AS (SELECT percentile_disc(0.5) WITHIN GROUP (ORDER BY v) AS v FROM (SELECT DISTINCT _commit_version AS v FROM state_changes)),
sc AS (SELECT * FROM state_changes WHERE _commit_version <= (SELECT v FROM vv)),
{CURRENT_CTE.replace('FROM state_changes', 'FROM sc')}
SELECT *, CAST((SELECT v FROM vv) AS BIGINT) AS as_of_version FROM state""",
    "silver_gold_divergence": f"""WITH {WINS_CTE}, {CURRENT_CTE}
SELECT c.post_id, s.extracted_time AS silver_extracted_time, c.extracted_time AS gold_extracted_time,
       s.score AS silver_score, c.score AS gold_score
FROM cur c LEFT JOIN (SELECT *, true AS present FROM state WHERE post_id IS NOT NULL) s ON c.post_id = s.post_id
WHERE s.present IS NULL OR s.extracted_time IS DISTINCT FROM c.extracted_time OR s.score IS DISTINCT FROM c.score""",
    "author_leaderboard": f"""WITH {WINS_CTE}, {DIMS_CTE}
SELECT c.author, count(*) AS posts, sum(score) AS total_score, sum(comments) AS total_comments,
  avg(CASE WHEN NOT isnan(upvote_ratio) THEN upvote_ratio END) AS avg_upvote_ratio, d.update_time AS last_seen
FROM cur c LEFT JOIN (SELECT member, update_time FROM dims WHERE dimension = 'author') d ON c.author = d.member
WHERE c.author IS NOT NULL GROUP BY c.author, d.update_time""",
    "flair_summary": f"""WITH {WINS_CTE}
SELECT flair, format, count(*) AS posts, sum(score) AS total_score, sum(comments) AS total_comments, avg(score) AS avg_score
FROM cur GROUP BY flair, format""",
    "domain_share": f"""WITH {WINS_CTE}, per AS (SELECT domain, count(*) AS posts FROM cur GROUP BY domain)
SELECT domain, posts, posts / (SELECT count(*) FROM cur) AS share, CAST(dense_rank() OVER (ORDER BY posts DESC) AS INT) AS rank FROM per""",
    "foreach_batch_fanout": f"""WITH {WINS_CTE},
m AS (SELECT DISTINCT _commit_version AS commit_version, 'dim_authors' AS target, author AS v FROM state_changes WHERE author IS NOT NULL
      UNION ALL SELECT DISTINCT _commit_version, 'dim_flairs', flair FROM state_changes WHERE flair IS NOT NULL
      UNION ALL SELECT DISTINCT _commit_version, 'dim_domains', domain FROM state_changes WHERE domain IS NOT NULL)
SELECT _commit_version AS commit_version, 'fact_posts' AS target, count(*) AS rows FROM wins GROUP BY 1
UNION ALL SELECT commit_version, target, count(*) FROM m GROUP BY 1, 2""",
    # landing analytics
    "score_trajectory": f"""WITH obs AS (SELECT * FROM post_snapshots WHERE post_id IS NOT NULL AND NOT {ANY_BAD}),
agg AS (SELECT post_id, count(DISTINCT extracted_time) AS observations, min(extracted_time) AS first_seen, max(extracted_time) AS last_seen,
           max(score) AS max_score FROM obs GROUP BY post_id),
f AS (SELECT o.post_id, max(o.score) AS first_score FROM obs o JOIN agg a ON o.post_id = a.post_id AND o.extracted_time = a.first_seen GROUP BY o.post_id),
l AS (SELECT o.post_id, max(o.score) AS last_score, max(o.comments) AS last_comments FROM obs o JOIN agg a ON o.post_id = a.post_id AND o.extracted_time = a.last_seen GROUP BY o.post_id)
SELECT a.post_id, a.observations, a.first_seen, a.last_seen, f.first_score, l.last_score, a.max_score, l.last_comments,
  CASE WHEN a.last_seen <> a.first_seen THEN (l.last_score - f.first_score) / (epoch_us(a.last_seen) - epoch_us(a.first_seen)) * 3600000000.0 END AS score_per_hour
FROM agg a JOIN f USING (post_id) JOIN l USING (post_id)""",
    "top_posts_per_day": f"""WITH obs AS (SELECT * FROM post_snapshots WHERE post_id IS NOT NULL AND created_utc IS NOT NULL AND NOT {ANY_BAD}),
lat AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY post_id
   ORDER BY extracted_time DESC NULLS LAST, score DESC NULLS LAST, title ASC NULLS FIRST, created_utc ASC NULLS FIRST) AS rn FROM obs) WHERE rn = 1),
d AS (SELECT post_id, score, title, CAST({PARSED_CREATED.replace("timezone('UTC', ", "(")} AS DATE) AS day FROM lat),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY score DESC NULLS LAST, post_id ASC) AS rank FROM d)
SELECT day, CAST(rank AS INT) AS rank, post_id, score, title FROM r WHERE rank <= 10""",
    "posting_hour_profile": f"""WITH obs AS (SELECT * FROM post_snapshots WHERE post_id IS NOT NULL AND created_utc IS NOT NULL AND NOT {ANY_BAD}),
lat AS (SELECT * EXCLUDE (rn) FROM (SELECT post_id, extracted_time, created_utc, row_number() OVER (PARTITION BY post_id
   ORDER BY extracted_time DESC NULLS LAST, post_id ASC NULLS FIRST, extracted_time ASC NULLS FIRST, created_utc ASC NULLS FIRST) AS rn FROM obs) WHERE rn = 1),
t AS (SELECT try_strptime(created_utc, '%Y-%m-%d %H:%M:%S') AS c FROM lat)
SELECT CAST(isodow(c) AS INT) AS weekday, CAST(hour(c) AS INT) AS hour, count(*) AS posts FROM t GROUP BY 1, 2""",
    "post_lifetime": f"""WITH s AS (SELECT *, {PARSED_CREATED} AS c FROM post_snapshots WHERE post_id IS NOT NULL),
agg AS (SELECT post_id, count(DISTINCT source_file) AS files, min(extracted_time) AS first_seen, max(extracted_time) AS last_seen FROM s GROUP BY post_id),
cr AS (SELECT post_id, arg_max(c, extracted_time) AS c FROM (SELECT * FROM s WHERE c IS NOT NULL) GROUP BY post_id)
SELECT a.post_id, a.files, a.first_seen, a.last_seen,
  (epoch_us(a.last_seen) - epoch_us(a.first_seen)) / 3600000000.0 AS visible_hours,
  (epoch_us(a.first_seen) - epoch_us(cr.c)) / 3600000000.0 AS created_to_first_seen_hours
FROM agg a LEFT JOIN cr USING (post_id)""",
    "file_arrival_lag": f"""WITH f AS (SELECT *, min(arrived_at) OVER (PARTITION BY file_name) AS first_arrival FROM snapshot_files WHERE {PICKED} AND scraped_at IS NOT NULL)
SELECT CAST(timezone('UTC', scraped_at) AS DATE) AS day, count(*) AS files,
  count(*) FILTER (WHERE floor((epoch_us(arrived_at) - epoch_us(scraped_at)) / 1000000) > 3600) AS late_files,
  CAST(max(floor((epoch_us(arrived_at) - epoch_us(scraped_at)) / 1000000)) AS BIGINT) AS max_lag_seconds,
  count(*) FILTER (WHERE arrived_at > first_arrival) AS redelivered
FROM f GROUP BY 1""",
    # listings and text
    "strip_quotes": """WITH kids AS (
  SELECT page_id, CAST(k.i - 1 AS INT) AS position, json_extract_string(k.c, '$.data.title') AS title, json_extract_string(k.c, '$.data.selftext') AS selftext
  FROM (SELECT page_id, CAST(json_extract(body, '$.data.children') AS JSON[]) AS ch FROM listing_pages
        WHERE http_status = 200 AND json_valid(body) AND json_extract(body, '$.data.children') IS NOT NULL) p,
       LATERAL (SELECT unnest(p.ch) AS c, generate_subscripts(p.ch, 1) AS i) k),
vals AS (SELECT page_id, position, 'title' AS field, title AS value FROM kids UNION ALL SELECT page_id, position, 'selftext', selftext FROM kids)
SELECT page_id, position, field, regexp_replace(value, '["''“”‘’\\\\]', '', 'g') AS value FROM vals""",
    "normalize_punctuation": f"""WITH {KIDS_CTE}
SELECT page_id, position, field, translate(value, chr(8212) || chr(160) || chr(8203), '- ') AS value FROM vals""",
    "collapse_whitespace": f"""WITH {KIDS_CTE}
SELECT page_id, position, field, trim(regexp_replace(value, '{UNICODE_SPACE}', ' ', 'g'), ' ') AS value FROM vals""",
    "listing_flatten": f"""WITH {KIDS_CTE}
SELECT page_id, position, json_extract_string(c, '$.data.id') AS post_id,
  coalesce(json_extract_string(c, '$.data.title'), '') AS title, coalesce(json_extract_string(c, '$.data.author'), '') AS author,
  TRY_CAST(json_extract(c, '$.data.score') AS INT) AS score, TRY_CAST(json_extract(c, '$.data.upvote_ratio') AS DOUBLE) AS upvote_ratio,
  TRY_CAST(json_extract(c, '$.data.num_comments') AS INT) AS comments, json_extract_string(c, '$.data.link_flair_text') AS flair,
  TRY_CAST(json_extract(c, '$.data.is_video') AS BOOLEAN) AS is_video, TRY_CAST(json_extract(c, '$.data.is_self') AS BOOLEAN) AS is_self,
  json_extract_string(c, '$.data.domain') AS domain, json_extract_string(c, '$.data.url') AS url,
  TRY_CAST(json_extract(c, '$.data.created_utc') AS DOUBLE) AS created_utc,
  coalesce(json_extract_string(c, '$.data.selftext'), '') AS selftext, fetched_at FROM kids""",
    "row_to_json": f"SELECT source_file, {ROW_JSON} AS raw_data FROM post_snapshots",
    "listing_page_status": """SELECT CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
    WHEN NOT json_valid(body) OR json_extract(body, '$.data.children') IS NULL OR json_type(json_extract(body, '$.data.children')) <> 'ARRAY' THEN 'unparsable'
    ELSE 'ok' END AS page_status, count(*) AS pages FROM listing_pages GROUP BY 1""",
    "skip_empty_batch": """WITH v AS (SELECT range AS commit_version FROM range(0, (SELECT max(_commit_version) + 1 FROM state_changes))),
c AS (SELECT _commit_version AS commit_version, count(*) AS rows FROM state_changes GROUP BY 1)
SELECT v.commit_version, coalesce(c.rows, 0) AS rows, coalesce(c.rows, 0) > 0 AS written FROM v LEFT JOIN c USING (commit_version)""",
    "epoch_to_string": """WITH kids AS (
  SELECT page_id, CAST(k.i - 1 AS INT) AS position, TRY_CAST(json_extract(k.c, '$.data.created_utc') AS DOUBLE) AS t
  FROM (SELECT page_id, CAST(json_extract(body, '$.data.children') AS JSON[]) AS ch FROM listing_pages
        WHERE http_status = 200 AND json_valid(body) AND json_extract(body, '$.data.children') IS NOT NULL) p,
       LATERAL (SELECT unnest(p.ch) AS c, generate_subscripts(p.ch, 1) AS i) k)
SELECT page_id, position, strftime(make_timestamp(CAST(floor(t) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS created_utc FROM kids""",
}
