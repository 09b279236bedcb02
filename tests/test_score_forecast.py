"""The score forecast beats "the score stays as it is", and knows nothing of the future it predicts."""

import datetime as dt
import math
import os

import pytest

from tests.compare import duck
from tierflow.plans.oracle import ANY_BAD, PARSED_CREATED
from tierflow.plans.score_forecast import score_forecast

# Which posts are predicted, and with which scores, stated apart from the job.
EXPECTED_SQL = f"""WITH s AS (SELECT post_id, score, extracted_time AS t, {PARSED_CREATED} AS c FROM post_snapshots
  WHERE post_id IS NOT NULL AND score IS NOT NULL AND extracted_time IS NOT NULL AND NOT {ANY_BAD}),
p AS (SELECT post_id, max(c) AS created FROM s GROUP BY post_id HAVING max(c) IS NOT NULL),
j AS (SELECT s.post_id, created, score, t FROM s JOIN p ON s.post_id = p.post_id),
e AS (SELECT DISTINCT ON (post_id) post_id, created, score AS early FROM j WHERE t <= created + INTERVAL 6 HOUR ORDER BY post_id, t DESC, score DESC),
a AS (SELECT DISTINCT ON (post_id) post_id, score AS actual FROM j WHERE t >= created + INTERVAL 24 HOUR ORDER BY post_id, t, score DESC),
b AS (SELECT e.*, actual FROM e LEFT JOIN a USING (post_id)),
n AS (SELECT post_id, row_number() OVER (ORDER BY created, post_id) AS i, count(*) OVER () AS n FROM b WHERE actual IS NOT NULL)
SELECT b.post_id, early, actual FROM b LEFT JOIN n USING (post_id) WHERE i IS NULL OR i > floor(0.8 * n)"""


def size(score):
    return math.log1p(max(score, 0))


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_forecast(spark, data_root, name):
    tables = os.path.join(data_root, name)
    got = score_forecast(spark, tables).collect()
    assert sorted((r["post_id"], r["early_score"], r["actual_score"]) for r in got) == sorted(duck(tables).execute(EXPECTED_SQL).fetchall())
    known = [r for r in got if r["actual_score"] is not None]
    errors = [abs(size(r["predicted_score"]) - size(r["actual_score"])) for r in known]
    unchanged = [abs(size(r["early_score"]) - size(r["actual_score"])) for r in known]
    assert len(known) >= 30 and sum(errors) < 0.9 * sum(unchanged)
    assert all(isinstance(r["created"], dt.datetime) and r["predicted_score"] is not None for r in got)
