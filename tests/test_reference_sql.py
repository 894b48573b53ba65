"""Each query with reference SQL gives the same rows in Spark and DuckDB."""

import duckdb
import pytest

from pyspark.errors import PySparkException

from frames import assert_same_rows, data_dir
from staylens import oracle
from staylens import queries as Q
from staylens.plans.cleaning import DuplicateKeyError

NAMES = sorted(oracle.oracle_queries())

# Occupancy keys repeated across markets make the one-to-one master join fail.
DUPLICATE_OCCUPANCY_SQL = """
SELECT count(*) FROM (
  SELECT listing_id FROM (SELECT DISTINCT listing_id, city FROM listing_calendar
                          WHERE listing_id IS NOT NULL)
  GROUP BY listing_id HAVING count(*) > 1)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    con = duckdb.connect()
    oracle.register_views(con, root)
    repeated = con.sql(DUPLICATE_OCCUPANCY_SQL).fetchall()[0][0] > 0
    try:
        df = getattr(Q, name)(spark, root)
        got = [r.asDict() for r in df.collect()]
    except (DuplicateKeyError, PySparkException) as error:
        assert repeated and "is not unique" in str(error)
        return
    assert name != "build_master" or not repeated
    rel = con.sql(oracle.oracle_queries()[name])
    cols = df.columns
    assert set(cols) <= set(rel.columns), set(cols) - set(rel.columns)
    want = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    assert got, "empty result"
    assert_same_rows(got, want, cols, rel=1e-9, abs_tol=1e-7)
