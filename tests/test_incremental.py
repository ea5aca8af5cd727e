"""Upserts, streams and incremental extracts: order, replay and restart do not change results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from carelens.operators.current import current_discharges, latest_of_repeated, latest_versions
from carelens.operators import merge
from carelens.operators.merge import merge_current_discharges, read_current
from carelens.plans.extracts import DISCHARGE_COLUMNS, discharges_current_merge, run_incremental_extract
from carelens.sources.portal import land_pages
from carelens.sources.tables import read_table
from carelens.streaming import jobs as st
from tests.conftest import assert_same_rows, data_dir, duck


def _fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{name}-", dir="/tmp")


def _arrival_parts(df, parts: int, order: list[str]):
    """Split ``df`` into ``parts`` arrival batches following ``order``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    return [ranked.where(F.col("_part") == i).drop("_part") for i in range(1, parts + 1)]


def _land(batch, folder: str, i: int) -> None:
    batch.coalesce(1).write.parquet(os.path.join(folder, f"batch-{i:03d}"))


def test_merge_order_and_replay(spark):
    root = data_dir("sf0.01")
    landed = read_table(spark, root, "discharges")
    year = F.year("created_at")
    years = sorted(r[0] for r in landed.select(year).distinct().collect())
    batches = [landed.where(year == y) for y in years]
    forward = discharges_current_merge(batches, _fresh("fwd") + "/t", rerun_first=True)
    backward = discharges_current_merge(list(reversed(batches)), _fresh("bwd") + "/t", rerun_first=True)
    expected = current_discharges(landed).select(*DISCHARGE_COLUMNS).toPandas()
    assert_same_rows(forward.toPandas(), expected)
    assert_same_rows(backward.toPandas(), expected)


def test_merge_keeps_newer_row(spark):
    schema = "row_id string, updated_at timestamp, v string"
    table = _fresh("upsert") + "/t"
    day1, day2 = dt.datetime(2015, 1, 1), dt.datetime(2015, 1, 2)
    new = spark.createDataFrame([("a", day2, "new")], schema)
    old = spark.createDataFrame([("a", day1, "old"), ("b", day1, None)], schema)
    merge_current_discharges(new, table)
    merge_current_discharges(old, table)
    rows = {r.row_id: r.v for r in read_current(spark, table).collect()}
    assert rows == {"a": "new", "b": None}


def test_stream_restart_in_many_batches(spark):
    root = data_dir("sf0.01")
    landed = read_table(spark, root, "discharges")
    work = _fresh("stream")
    source = os.path.join(work, "landing")
    # Arrival order is by row id, not by update time, so older versions can arrive after newer ones.
    parts = _arrival_parts(landed, 6, ["row_id", "updated_at"])
    for i, part in enumerate(parts[:3]):
        _land(part, source, i)
    args = dict(schema=landed.schema, max_files=1)
    st.stream_facility_mortality(spark, source + "/*", state_root=f"{work}/state", checkpoint=f"{work}/ck", **args)
    st.stream_current_discharges(spark, source + "/*", table_path=f"{work}/cur", checkpoint=f"{work}/ck2", **args)
    for i, part in enumerate(parts[3:], start=3):
        _land(part, source, i)
    st.stream_facility_mortality(spark, source + "/*", state_root=f"{work}/state", checkpoint=f"{work}/ck", **args)
    st.stream_current_discharges(spark, source + "/*", table_path=f"{work}/cur", checkpoint=f"{work}/ck2", **args)
    con = duck(root)
    assert_same_rows(st.read_running_mortality(spark, f"{work}/state").toPandas(),
                     con.execute(st.STREAM_FACILITY_MORTALITY_SQL).df())
    current = st.read_current_discharges(spark, f"{work}/cur").select(
        "row_id", "created_at", "updated_at", "discharge_year", "facility_id", "facility_name", "length_of_stay",
        "patient_disposition", "apr_drg_code", "apr_severity_of_illness_code", "source_of_payment_1")
    assert_same_rows(current.toPandas(), con.execute(st.STREAM_CURRENT_DISCHARGES_SQL).df())


def test_page_stream_in_fetch_order(spark):
    root = data_dir("sf0.1")
    pages = read_table(spark, root, "portal_pages")
    work = _fresh("pages")
    source = os.path.join(work, "landing")
    for i, part in enumerate(_arrival_parts(pages, 5, ["fetched_at", "run_id", "page_offset"])):
        _land(part, source, i)
        st.stream_land_portal_pages(spark, source + "/*", pages.schema, f"{work}/state", f"{work}/ck", max_files=1)
    assert_same_rows(st.read_landed_records(spark, f"{work}/state").toPandas(),
                     duck(root).execute(st.STREAM_LAND_PORTAL_PAGES_SQL).df())


def test_second_incremental_run_writes_nothing(spark):
    root = data_dir("sf0.001")
    current = current_discharges(read_table(spark, root, "discharges"))
    manifest = read_table(spark, root, "extract_manifest")
    store = _fresh("store")
    first = run_incremental_extract(current, manifest, store, [2014]).toPandas()
    todo = set(map(tuple, first[first.action == "extract"][["facility_id", "discharge_year"]].to_numpy()))
    assert todo, "the manifest should leave some facility-years to extract"
    entries = spark.read.parquet(f"{store}/manifest/*").toPandas()
    written = {(f, y) for f, y, p in entries[["facility_id", "discharge_year", "extract_path"]].itertuples(index=False)
               if any(n.endswith(".parquet") for n in os.listdir(p))}
    assert written == todo
    before = sorted(os.listdir(f"{store}/extracts"))
    second = run_incremental_extract(current, manifest, store, [2014]).toPandas()
    assert set(second.action) == {"reuse"}
    assert before == sorted(os.listdir(f"{store}/extracts"))
    refresh = run_incremental_extract(current, manifest, store, [2014], refresh=True).toPandas()
    assert set(refresh.action) == {"extract"}


def test_lost_and_empty_extracts(spark):
    current = current_discharges(read_table(spark, data_dir("sf0.001"), "discharges"))
    none = read_table(spark, data_dir("sf0.001"), "extract_manifest").limit(0)
    store = _fresh("store")
    ids = [r[0] for r in current.where("discharge_year = 2014 AND facility_id IS NOT NULL")
           .select("facility_id").distinct().orderBy("facility_id").limit(2).collect()]
    two = current.where(F.col("facility_id").isin(ids))
    # made up: the second facility's stays can't be read, so it has no valid rows
    bad = two.withColumn("length_of_stay", F.when(F.col("facility_id") == ids[1], "n/a").otherwise(F.col("length_of_stay")))
    run_incremental_extract(bad, none, store, [2014])
    entries = spark.read.parquet(f"{store}/manifest/*").collect()
    assert [(r.facility_id, r.status) for r in entries] == [(ids[0], "ok")]
    os.rename(entries[0].extract_path, entries[0].extract_path.replace("facility_id=", "_lost-"))
    again = {r.facility_id: r.action for r in run_incremental_extract(two, none, store, [2014]).collect()}
    assert again == {ids[0]: "extract", ids[1]: "extract"}


def test_interrupted_merge_is_replayed(spark):
    schema = "row_id string, updated_at timestamp, v string"
    table = _fresh("upsert") + "/t"
    day = dt.datetime(2015, 1, 1)
    os.makedirs(f"{table}/00000001-delta/_temporary/0")  # what a first write leaves when it is killed
    merge_current_discharges(spark.createDataFrame([("a", day, "x")], schema), table)
    os.makedirs(f"{table}/00000003-delta")
    for n in range(14):
        merge_current_discharges(spark.createDataFrame([("b", day + dt.timedelta(n), str(n))], schema), table)
    assert {r.row_id: r.v for r in read_current(spark, table).collect()} == {"a": "x", "b": "13"}
    assert any("-base-" in name for name in os.listdir(table))


def test_long_runs_keep_two_bases(spark, monkeypatch):
    monkeypatch.setattr(merge, "BUCKET_ROWS", 10)
    schema = "row_id string, updated_at timestamp, v string"
    table = _fresh("upsert") + "/t"
    day = dt.datetime(2015, 1, 1)
    spark.createDataFrame([("old", day, "x")], schema).write.parquet(f"{table}/00000001-delta")  # of an earlier process
    for n in range(40):
        rows = [(f"k{i}", day + dt.timedelta(n), str(n)) for i in range(n % 5, 50, 5)]
        merge_current_discharges(spark.createDataFrame(rows, schema), table)
    names = sorted(os.listdir(table))
    assert len([n for n in names if "-base-" in n]) == 2 and len(names) < 2 * merge.COMPACT_AFTER + 4
    assert "00000001-delta" in names
    current = {r.row_id: r.v for r in read_current(spark, table).collect()}
    assert current == {"old": "x"} | {f"k{i}": str(35 + i % 5) for i in range(50)}
    some = spark.createDataFrame([("k7",), ("new",)], "row_id string")
    found = merge.read_latest(spark, table, ["row_id"], "updated_at", only=some)
    assert [(r.row_id, r.v) for r in found.collect()] == [("k7", "37")]
    buckets = os.listdir(f"{table}/{[n for n in names if '-base-' in n][-1]}")
    read = merge._stored_rows(spark, table, ["row_id"], some).select(F.input_file_name()).distinct().collect()
    assert len([r for r in read if "key_bucket=" in r[0]]) <= 2 and len([b for b in buckets if "key_bucket=" in b]) > 4


def test_new_checkpoint_over_old_totals(spark):
    """Made-up stays: a second stream with its own checkpoint sees the first file again and a new one."""
    schema = "row_id string, updated_at timestamp, discharge_year int, facility_id int, patient_disposition string"
    work = _fresh("stream")
    day = dt.datetime(2015, 1, 1)
    for n, checkpoint in enumerate("ab"):
        _land(spark.createDataFrame([(f"r{n}", day, 2014, 1, "Expired")], schema), f"{work}/landing", n)
        st.stream_facility_mortality(spark, f"{work}/landing/*", spark.createDataFrame([], schema).schema, f"{work}/state", f"{work}/{checkpoint}", max_files=1)
    assert [(r.discharges, r.deaths) for r in st.read_running_mortality(spark, f"{work}/state").collect()] == [(2, 2)]


def test_saved_pages_arrive_in_parts(spark):
    """Made-up responses, one of them spread over lines; the first page is fetched again and is shorter then."""
    schema = "body string, run_id long, dataset_tag string, page_offset long, fetched_at timestamp, http_status int"
    day = dt.datetime(2015, 1, 1)
    pages = [('[{":id": "a"},\n {":id": "b", "total_charges": 1.50}]', 1, "t", 0, day, 200), ("busy", 1, "t", 2, day, 503),
             ('[{":id": "c"}]', 1, "t", 2, day + dt.timedelta(1), 200), ('[{":id": "b"}]', 1, "t", 0, day + dt.timedelta(2), 200)]
    work = _fresh("pages")
    seen = []
    for page in pages:
        folders = ["run_id", "dataset_tag", "page_offset", "fetched_at", "http_status"]
        spark.createDataFrame([page], schema).write.mode("append").partitionBy(*folders).text(f"{work}/saved")
        for _ in range(2):
            st.stream_land_saved_pages(spark, f"{work}/saved", f"{work}/state", f"{work}/checkpoint")
        seen.append(sorted((r.row_id, r.page_offset, r.total_charges) for r in st.read_landed_records(spark, f"{work}/state").collect()))
    a, b, c = ("a", 0, None), ("b", 0, "1.50"), ("c", 2, None)
    assert seen == [[a, b], [a, b], [a, b, c], [("b", 0, None), c]]


def test_refetched_empty_page_and_number_literals(spark):
    # made-up pages: the second run's only page is fetched again and is empty then
    schema = "run_id long, dataset_tag string, query string, page_offset long, page_limit int, fetched_at timestamp, http_status int, body string"
    body = '[{":id": "r1", "total_charges": 1.50, "facility_id": 13, "facility_name": "a \\"1\\": 2.0, b"},{":id":"r2","total_charges":12345678.90}]'
    day = dt.datetime(2015, 1, 1)
    work = _fresh("pages")
    pages = [(1, "t", "", 0, 50, day, 200, body), (2, "t", "", 0, 50, day, 200, '[{":id": "old"}]'), (2, "t", "", 0, 50, day + dt.timedelta(1), 200, "[]")]
    for i, page in enumerate(pages):
        _land(spark.createDataFrame([page], schema), f"{work}/landing", i)
    df = spark.createDataFrame(pages, schema)
    st.stream_land_portal_pages(spark, f"{work}/landing/*", df.schema, f"{work}/state", f"{work}/ck", max_files=1)
    landed = st.read_landed_records(spark, f"{work}/state")
    assert dict(landed.dtypes)["run_id"] == "bigint"
    for rows in (landed, land_pages(df)):
        assert {(r.row_id, r.total_charges, r.facility_id, r.facility_name) for r in rows.collect()} == {
            ("r1", "1.50", "13", 'a "1": 2.0, b'), ("r2", "12345678.90", None, None)}


def _as_file_and_folder(df) -> list[str]:
    """The table ``discharges`` or ``portal_pages`` below two roots: as one file, and as a folder of several."""
    name = "portal_pages" if "body" in df.columns else "discharges"
    folder, file = _fresh("folder"), _fresh("file")
    df.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    df.toPandas().to_parquet(f"{file}/{name}.parquet", coerce_timestamps="us")
    return [file, folder]


def _made_up_stays(spark):
    schema = ("row_id string, created_at timestamp, updated_at timestamp, discharge_year int, facility_id int, facility_name string, length_of_stay string, "
              "patient_disposition string, apr_drg_code int, apr_severity_of_illness_code int, source_of_payment_1 string")
    day = dt.datetime(2015, 1, 1)
    return spark.createDataFrame([(f"r{i % 4}", day, day + dt.timedelta(i), 2014, 1, "A", "3", "Expired" if i > 4 else "Home", 1, 1, "Self-Pay")
                                  for i in range(6)], schema)


def test_current_discharges_from_a_table_folder(spark):
    for root in _as_file_and_folder(_made_up_stays(spark)):
        rows = st.stream_current_discharges_job(spark, root).collect()
        assert sorted((r.row_id, r.updated_at.day) for r in rows) == [("r0", 5), ("r1", 6), ("r2", 3), ("r3", 4)]


def test_facility_mortality_from_a_table_folder(spark):
    for root in _as_file_and_folder(_made_up_stays(spark)):
        rows = st.stream_facility_mortality_job(spark, root).collect()
        assert [(r.facility_id, r.discharges, r.deaths) for r in rows] == [(1, 4, 1)]


def test_portal_pages_from_a_table_folder(spark):
    """Made-up responses of one run."""
    schema = "run_id long, dataset_tag string, query string, page_offset long, page_limit int, fetched_at timestamp, http_status int, body string"
    pages = [(1, "t", "", i, 1, dt.datetime(2015, 1, 1), 200, '[{":id": "r%d"}]' % i) for i in range(5)]
    for root in _as_file_and_folder(spark.createDataFrame(pages, schema)):
        rows = st.stream_land_portal_pages_job(spark, root).collect()
        assert sorted(r.row_id for r in rows) == [f"r{i}" for i in range(5)]


def test_merge_shuffles_no_whole_rows_of_single_keys(spark):
    """Made-up rows with a wide column, one of them in two versions: only keys that repeat meet in a window."""
    schema = "row_id string, updated_at timestamp, v string"
    day = dt.datetime(2015, 1, 1)
    rows = [(f"r{i}", day, "x" * 50) for i in range(200)] + [("r7", day + dt.timedelta(1), "new"), ("r7", day, None), (None, day, "a"), (None, None, "b")]
    work = _fresh("single")
    spark.createDataFrame(rows, schema).write.parquet(f"{work}/rows")
    table = spark.read.parquet(f"{work}/rows")
    found = latest_of_repeated(table, "row_id", "updated_at")
    assert sorted(map(str, found.collect())) == sorted(map(str, latest_versions(table, "row_id", "updated_at").collect()))
    merge_current_discharges(table, f"{work}/t")
    plan = read_current(spark, f"{work}/t")._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and "bitmap_construct_agg" in plan
