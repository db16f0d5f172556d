"""Every job with reference SQL returns what the SQL returns on the small test tables."""

import pytest

import compare
from shelfwise.plans import jobs, scopes
from shelfwise.plans import sql as reference_sql


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, data_root, name):
    root = f"{data_root}/sf0.001"
    job = getattr(jobs, name, None) or getattr(scopes, name)
    got = job(spark, root).toPandas()
    want = compare.run_sql(root, name)
    assert not compare.diff(got, want)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approximate_buyers_within_tolerance(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    sql = """
    WITH p AS (SELECT max(dt) AS end_dt,
                      CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
               FROM skus)
    SELECT cid3, sku_id, count(DISTINCT user_id) AS exact FROM order_lines, p
    WHERE valid AND dt BETWEEN p.start_dt AND p.end_dt AND user_id <> -1 GROUP BY ALL"""
    exact = compare.duck(root).execute(sql).df().set_index(["cid3", "sku_id"])
    got = jobs.approx_distinct_buyers(spark, root).toPandas().set_index(["cid3", "sku_id"])
    assert set(got.index) == set(exact.index)
    j = got.join(exact)
    rel = (j["buyers"] - j["exact"]).abs() / j["exact"]
    assert (j.loc[j["exact"] < 50, "buyers"] == j.loc[j["exact"] < 50, "exact"]).all()
    assert (rel <= 0.15).all() and (rel <= 0.05).mean() >= 0.95
