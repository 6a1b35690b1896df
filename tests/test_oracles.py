"""Every query with reference SQL agrees with DuckDB over the same tables."""

import os

import pytest

from dropwise.oracles import ORACLE_SQL
from dropwise.plans import jobs

from oracle_check import compare


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, data_root, name):
    base = os.path.join(data_root, "sf0.001")
    ok, msg = compare(getattr(jobs, name)(spark, base), ORACLE_SQL[name], base)
    assert ok, msg


@pytest.mark.parametrize("name", ["vendor_allocation", "final_allocation", "rfm_score_normalized", "feed_correction_audit"])
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name):
    base = os.path.join(data_root, "odd")
    ok, msg = compare(getattr(jobs, name)(spark, base), ORACLE_SQL[name], base)
    assert ok, msg
