"""CSV round trips, stacking of differing summaries, and the statewide run's manifest."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelens.operators.current import current_discharges
from carelens.plans.extracts import statewide_run
from carelens.plans.mortality import statewide_drg_profile
from carelens.plans.preparation import prepared_rows
from carelens.operators.compare import count_differences
from carelens.plans.extracts import combine_summaries
from carelens.sources.files import read_csv_table, stack_frames, write_csv_table
from carelens.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir


def test_statewide_run_round_trip(spark):
    root = data_dir("sf0.001")
    prepared = prepared_rows(current_discharges(read_table(spark, root, "discharges")))
    out = tempfile.mkdtemp(prefix="run-statewide-", dir="/tmp")
    manifest = statewide_run(prepared, out, [2014]).toPandas()
    expected_keys = prepared.where("discharge_year = 2014").select("facility_id", "discharge_year").distinct().count()
    assert len(manifest) == expected_keys
    assert manifest.manifest_key.is_unique and manifest.facility_csv.is_unique
    assert manifest.apr_drg_facility_csv.is_unique and manifest.facility_csv.notna().all()
    for path in manifest.facility_csv.head(3):
        assert os.path.isdir(path)
    assert os.path.isdir(os.path.join(out, "manifest"))
    cols = ["row_id", "discharge_year", "facility_id", "length_of_stay_number", "apr_drg_code_with_description"]
    parts = ["discharge_year", "facility_id"]
    schema = StructType([f for f in prepared.schema.fields if f.name not in parts]
                        + [prepared.schema[p] for p in parts])
    back = read_csv_table(spark, os.path.join(out, "extracts"), schema)
    assert_same_rows(back.select(*cols).toPandas(),
                     prepared.where("discharge_year = 2014").select(*cols).toPandas())


def test_csv_write_and_read(spark):
    df = spark.createDataFrame([(1, "a,b", None), (2, "c", 3.5)], "k int, s string, x double")
    path = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp") + "/t"
    write_csv_table(df, path, ["k"])
    back = read_csv_table(spark, path, "s string, x double, k int").select("k", "s", "x")
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_keeps_every_value(spark):
    # made up: texts that plain CSV settings change
    odd = ["a", " a ", "", None, "\t", " ", "\n", "\r", "\r\n", "a\r\nb", '"', '""', 'a"b', "\\", 'a\\"', ",", "é😀", "null", "\\N", "#x", "\x00", "\u2028"]
    rows = [(i, a, b, None if i % 5 == 0 else i / 3, dt.datetime(2014, 7, 1, 2, 3, 4, i)) for i, (a, b) in enumerate(itertools.product(odd, odd))]
    df = spark.createDataFrame(rows, "k int, a string, b string, x double, t timestamp")
    path = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp") + "/t"
    write_csv_table(df, path)
    assert sorted(map(tuple, read_csv_table(spark, path, df.schema).collect())) == rows


def test_differences_count_rows_once(spark):
    schema = "g int, a string, b string"
    one = spark.createDataFrame([(1, "x", None), (1, "x", None), (1, "y", ""), (2, "z", "z"), (3, None, "q")], schema)
    other = spark.createDataFrame([(1, None, "x"), (1, "x", None), (1, "y", None), (2, "z", "z"), (4, "new", "q")], schema)
    assert dict(map(tuple, count_differences(one, other, ["g"]).collect())) == {1: 2, 2: 0, 3: 1, 4: 1}


def test_combined_years_may_lack_columns(spark):
    out = tempfile.mkdtemp(prefix="run-combined-", dir="/tmp")
    all_columns = spark.createDataFrame([(2013, 1, 5, None), (2014, 1, 6, " x")], "discharge_year int, facility_id int, `ins: Medicare` long, label string")
    for year, columns in ((2013, ["facility_id", "`ins: Medicare`"]), (2014, ["facility_id", "label", "`ins: Medicare`"])):
        write_csv_table(all_columns.where(f"discharge_year = {year}").select(*columns), f"{out}/summaries/discharge_year={year}", ["facility_id"])
    combined = combine_summaries(spark, out, all_columns.schema)
    assert combined.schema == all_columns.schema and sorted(combined.collect()) == sorted(all_columns.collect())
    assert os.path.exists(f"{out}/combined/_SUCCESS")


def test_stack_summaries_with_different_columns(spark):
    a = spark.createDataFrame([(1, 5)], "facility_id int, `ins: Medicare` long")
    b = spark.createDataFrame([(2, 7)], "facility_id int, `ins: Self-Pay` long")
    rows = {r.facility_id: r.asDict() for r in stack_frames([a, b]).collect()}
    assert rows[1]["ins: Self-Pay"] is None and rows[2]["ins: Medicare"] is None


def test_profile_names_survive_parquet(spark):
    root = data_dir("sf0.001")
    profile = statewide_drg_profile(prepared_rows(current_discharges(read_table(spark, root, "discharges"))), [2014])
    path = tempfile.mkdtemp(prefix="run-profile-", dir="/tmp") + "/p"
    profile.write.parquet(path)
    back = spark.read.parquet(path)
    assert back.columns == profile.columns and back.count() == profile.count()
    assert "APR severity: 0 - nan" in back.columns and "ins: Blue Cross/Blue Shield" in back.columns
    assert back.where(F.col("`gender: F`") + F.col("`gender: M`") + F.col("`gender: U`")
                      > F.col("number_of_discharges")).count() == 0
