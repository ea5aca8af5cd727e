"""Properties that have no single right answer: rank-error bounds and every query running."""

from __future__ import annotations

import pandas as pd

from carelens.plans import mortality
from carelens.plans.preparation import prepared_from_tables
from tests.conftest import data_dir


def test_approx_percentiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    prepared = prepared_from_tables(spark, root)
    approx = mortality.drg_los_percentiles_approx(prepared).toPandas()
    rows = prepared.select("discharge_year", "apr_drg_code_with_description", "length_of_stay_number").toPandas()
    groups = {k: g["length_of_stay_number"].to_numpy() for k, g in
              rows.groupby(["discharge_year", "apr_drg_code_with_description"])}
    assert len(approx) == len(groups)
    for r in approx.itertuples(index=False):
        values = groups[(r.discharge_year, r.apr_drg_code_with_description)]
        assert r.n == len(values)
        for p, v in [(0.25, r.p25), (0.50, r.p50), (0.75, r.p75), (0.95, r.p95), (0.99, r.p99)]:
            assert v in set(values.tolist())
            assert (values < v).mean() <= p + 0.01
            assert (values <= v).mean() >= p - 0.01


def test_exact_percentiles_monotone(spark):
    out = mortality.drg_los_percentiles(prepared_from_tables(spark, data_dir("odd"))).toPandas()
    cols = ["p01", "p05", "p25", "p50", "p75", "p95", "p99"]
    assert (out[cols].diff(axis=1).iloc[:, 1:] >= -1e-12).all().all()
    single = out[out.n == 1]
    assert (single[cols].nunique(axis=1) == 1).all()
    assert isinstance(out, pd.DataFrame)


def test_cluster_conf_scales_partitions():
    from carelens.session import cluster_conf

    small, big = cluster_conf(10 * 1024 ** 2), cluster_conf(100 * 1024 ** 4)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)


def _paged(records, limit, start):
    import datetime as dt
    import json

    pages, offset, when = [], 0, start
    while True:
        chunk = records[offset:offset + limit]
        when += dt.timedelta(seconds=1)
        pages.append((1, "tag", "", offset, limit, when, 200, json.dumps(chunk)))
        if len(chunk) < limit:
            return pages
        offset += limit


def test_landing_does_not_depend_on_page_size(spark):
    import datetime as dt
    import json

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from carelens.sources.portal import land_pages

    schema = ("run_id long, dataset_tag string, query string, page_offset long, page_limit int, "
              "fetched_at timestamp, http_status int, body string")
    t0 = dt.datetime(2016, 1, 1)

    # records, page sizes and a refetch are generated for the test
    @settings(max_examples=6, deadline=None)
    @given(n=st.integers(0, 23), limit=st.integers(1, 9), refetch=st.booleans())
    def check(n, limit, refetch):
        records = [{":id": f"r{i}", "length_of_stay": i if i % 3 else str(i), "gender": None if i % 4 == 0 else "F"}
                   for i in range(n)]
        pages = _paged(records, limit, t0)
        if refetch:
            pages.append((1, "tag", "", 0, limit, t0 - dt.timedelta(days=1), 503, json.dumps({"error": True})))
            pages.append((1, "tag", "", 0, limit, t0 + dt.timedelta(days=1), 200, json.dumps(records[:limit])))
        got = sorted((r.row_id, r.length_of_stay, r.gender) for r in land_pages(spark.createDataFrame(pages, schema))
                     .collect())
        want = sorted((f"r{i}", str(i), None if i % 4 == 0 else "F") for i in range(n))
        assert got == want

    check()


def test_results_do_not_depend_on_partition_count(spark):
    from carelens.operators.current import current_discharges
    from carelens.sources.tables import read_table

    root = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = {}
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            current = current_discharges(read_table(spark, root, "discharges"))
            out[parts] = sorted(tuple(r) for r in mortality.facility_mortality(current).collect())
        assert out["1"] == out["13"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_los_outliers_match_brute_force(spark):
    import numpy as np

    prepared = prepared_from_tables(spark, data_dir("sf0.01"))
    got = mortality.los_outlier_facilities(prepared, min_discharges=3, min_facilities=4).toPandas()
    rows = prepared.select("discharge_year", "apr_drg_code_with_description", "facility_id",
                           "length_of_stay_number").toPandas()
    fac = (rows.groupby(["discharge_year", "apr_drg_code_with_description", "facility_id"])["length_of_stay_number"]
           .agg(["count", "mean"]).reset_index())
    fac = fac[fac["count"] >= 3]
    want = set()
    for key, g in fac.groupby(["discharge_year", "apr_drg_code_with_description"]):
        if len(g) < 4:
            continue
        q1, q3 = np.percentile(g["mean"], [25, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        for r in g.itertuples():
            if r.mean > hi + 1e-9 or r.mean < lo - 1e-9:
                want.add((key[0], key[1], r.facility_id, "high" if r.mean > hi else "low"))
    have = {(r.discharge_year, r.apr_drg_code_with_description, r.facility_id, r.direction)
            for r in got.itertuples()}
    assert have == want
