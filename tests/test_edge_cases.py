"""Small hand-built tables with known answers for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from carelens.functions import code_label, expired_flag, numeric_stay, top_coded_stay
from carelens.plans import cohorts, mortality, preparation
from carelens.sources import portal

T0 = dt.datetime(2015, 1, 1)

DISCHARGE_SCHEMA = (
    "row_id string, updated_at timestamp, discharge_year int, facility_id int, facility_name string, "
    "age_group string, gender string, length_of_stay string, patient_disposition string, "
    "ccs_procedure_code int, apr_drg_code int, apr_drg_description string, apr_mdc_code int, "
    "apr_mdc_description string, apr_severity_of_illness_code int, apr_severity_of_illness_description string, "
    "apr_risk_of_mortality string, source_of_payment_1 string, admit_day_of_week string"
)


def discharge(row_id, los="3", year=2014, facility_id=1, name="A", disposition="Home", drg=100, drg_desc="D",
              severity=1, severity_desc="Minor", age="0 to 17", gender="F", procedure=105, updated=T0,
              risk="Minor", payer="Medicare", day="MON"):
    return (row_id, updated, year, facility_id, name, age, gender, los, disposition, procedure, drg, drg_desc, 7,
            "M", severity, severity_desc, risk, payer, day)


def frame(spark, rows):
    return spark.createDataFrame(rows, DISCHARGE_SCHEMA)


def test_percentiles_interpolate_linearly(spark):
    rows = [discharge(f"r{i}", los=str(v)) for i, v in enumerate([1, 2, 3, 4, 10])]
    rows.append(discharge("r9", los="120 +"))
    out = mortality.drg_los_percentiles(preparation.prepared_rows(frame(spark, rows))).first()
    assert out.n == 6
    got = [out.p01, out.p05, out.p25, out.p50, out.p75, out.p95, out.p99]
    assert got == pytest.approx([1.05, 1.25, 2.25, 3.5, 8.5, 92.5, 114.5])


def test_labels_keep_rightmost_digits_and_nan(spark):
    df = spark.createDataFrame([(7, "x"), (12345, "y"), (0, None)], "code int, d string")
    labels = [r[0] for r in df.select(code_label("code", "d", 4)).collect()]
    assert labels == ["0007 - x", "2345 - y", "0000 - nan"]
    assert df.select(code_label("code", "d", 1)).collect()[2][0] == "0 - nan"
    assert df.select(code_label("code", "d", 3)).collect()[0][0] == "007 - x"


def test_stay_readings(spark):
    df = spark.createDataFrame([("3",), ("120 +",), ("abc",), (" 4",), ("",), (None,), ("N/A",)], "s string")
    rows = df.select(top_coded_stay("s"), numeric_stay("s")).collect()
    assert [r[0] for r in rows] == [3, 120, None, 4, None, None, None]
    assert [r[1] for r in rows] == [3.0, None, None, 4.0, None, None, None]


def test_quarantine_reasons_in_order(spark):
    rows = [discharge("ok"), discharge("nofac", facility_id=None, los="abc"),
            discharge("nodrg", drg=None), discharge("bad", los="N/A"), discharge("empty", los="")]
    reasons = {r.row_id: r.reason for r in preparation.split_invalid(frame(spark, rows)).collect()}
    assert reasons == {"ok": None, "nofac": "facility_id", "nodrg": "apr_drg_code", "bad": "length_of_stay",
                       "empty": "length_of_stay"}


def test_zero_death_facility_and_null_disposition(spark):
    rows = [discharge("a1", name="A", disposition="Expired"), discharge("a2", name="A", disposition=None),
            discharge("b1", name="B", facility_id=2), discharge("n1", name=None, facility_id=None)]
    df = frame(spark, rows)
    fm = mortality.facility_mortality(df).collect()
    assert [(r.facility_name, r.discharge_count, r.expired_count) for r in fm] == [("A", 2, 1)]
    assert [r[0] for r in df.select(expired_flag()).collect()] == [True, False, False, False]
    counts = {r.facility_id: r.discharges for r in mortality.facility_discharge_counts(df).collect()}
    assert counts == {1: 2, 2: 1, None: 1}
    state = mortality.statewide_drg_mortality(preparation.prepared_rows(df)).first()
    assert state.deaths == 1 and state.discharges == 3


def test_masking_keeps_row_count(spark):
    rows = [discharge("s5", los="5"), discharge("s41", los="41")]
    out = cohorts.masked_outlier_stays(frame(spark, rows)).collect()
    assert len(out) == 2
    assert sorted(out, key=lambda r: r.row_id is None)[0].length_of_stay == 5
    assert [r for r in out if r.row_id is None][0].asDict() == {
        "row_id": None, "facility_id": None, "facility_name": None, "age_group": None, "gender": None,
        "length_of_stay": None}


def test_margins_recomputed_from_rows(spark):
    rows = [discharge("1", name="a", year=2013, los="1"), discharge("2", name="a", year=2013, los="3"),
            discharge("3", name="a", year=2014, los="10"), discharge("4", name="b", year=2013, los="20"),
            discharge("5", name="b", year=2014, los=None)]
    cells = {(r.facility_name, r.discharge_year): r for r in cohorts.facility_year_los_margins(frame(spark, rows))
             .collect()}
    grand = cells[("All", "All")]
    assert (grand.cases, grand.mean_length_of_stay, grand.median_length_of_stay) == (5, 8.5, 6.5)
    assert cells[("b", "2014")].cases == 1 and cells[("b", "2014")].mean_length_of_stay is None
    assert len(cells) == 9
    assert sum(cells[(f, "All")].cases for f in ["a", "b"]) == grand.cases


def test_label_from_lowest_row_id(spark):
    rows = [discharge("r2", name="New Name"), discharge("r1", name="Old Name"), discharge("r3", name="New Name")]
    out = preparation.facility_label_conflicts(frame(spark, rows)).collect()
    assert [(r.distinct_names, r.chosen_name) for r in out] == [(2, "Old Name")]


def test_zero_patient_days_gives_null_rate(spark):
    rows = [discharge(f"z{i}", los="0", disposition="Expired" if i == 0 else "Home") for i in range(10)]
    out = mortality.drg_mortality(frame(spark, rows), "A").first()
    assert out.total_days == 0 and out.number_hospital_deaths_per_patient_days is None
    assert out.number_hospital_deaths_per_discharge == 0.1


def test_ties_ordered_by_name(spark):
    rows = [discharge("1", name="B", disposition="Expired"), discharge("2", name="A", disposition="Expired")]
    out = mortality.facility_mortality(frame(spark, rows)).orderBy("rate_rank").collect()
    assert [(r.facility_name, r.rate_rank) for r in out] == [("A", 1), ("B", 2)]


def test_undeclared_categories_reported(spark):
    rows = [discharge("1", payer="Unknown", risk="Unknown"), discharge("2", gender="X")]
    out = {(r.dimension, r.category) for r in preparation.undeclared_categories(
        preparation.prepared_rows(frame(spark, rows))).collect()}
    assert out == {("payer", "Unknown"), ("gender", "X")}


@pytest.mark.parametrize("n", [0, 9, 10, 11, 25])
def test_pages_every_record_once(spark, n):
    limit = 10
    records = [{":id": f"r{i}", "length_of_stay": i, "facility_name": "A"} for i in range(n)]
    pages, offset = [], 0
    while True:
        chunk = records[offset:offset + limit]
        pages.append((1, "tag", "", offset, limit, T0 + dt.timedelta(seconds=offset), 200, json.dumps(chunk)))
        if len(chunk) < limit:
            break
        offset += limit
    # a failed fetch and a restarted refetch of the first page, both invented for the test
    pages.append((1, "tag", "", 0, limit, T0 - dt.timedelta(hours=1), 503, '{"error":true}'))
    pages.append((1, "tag", "", 0, limit, T0 + dt.timedelta(hours=1), 200, json.dumps(records[:limit])))
    schema = ("run_id long, dataset_tag string, query string, page_offset long, page_limit int, "
              "fetched_at timestamp, http_status int, body string")
    df = spark.createDataFrame(pages, schema)
    landed = portal.land_pages(df).collect()
    assert sorted(r.row_id for r in landed) == sorted(f"r{i}" for i in range(n))
    assert all(r.length_of_stay == str(int(r.row_id[1:])) for r in landed)
    check = portal.page_completeness_check(df).first()
    assert check.records == n and check.complete and check.refetched == 1
    assert check.failed_offsets == 0


def test_incomplete_run_is_flagged(spark):
    # a run that stopped at a failed page, invented for the test
    schema = ("run_id long, dataset_tag string, query string, page_offset long, page_limit int, "
              "fetched_at timestamp, http_status int, body string")
    full = json.dumps([{":id": f"r{i}"} for i in range(10)])
    df = spark.createDataFrame([(2, "t", "", 0, 10, T0, 200, full),
                                (2, "t", "", 10, 10, T0, 503, '{"error":true}')], schema)
    check = portal.page_completeness_check(df).first()
    assert (check.records, check.last_offset, check.failed_offsets, check.complete) == (10, 0, 1, False)


def test_density_integrates_to_one(spark):
    rows = [discharge(f"d{i}", los=str(v)) for i, v in enumerate([2, 3, 3, 4, 5, 8, 13])]
    rows += [discharge("one", los="4", age="18 to 29")]
    dens = cohorts.los_density_profile(frame(spark, rows)).orderBy("grid_index").collect()
    assert {r.age_group for r in dens} == {"0 to 17"}
    step = dens[1].x - dens[0].x
    area = sum(r.density for r in dens) * step
    assert math.isclose(area, 1.0, rel_tol=0.05)
    assert math.isclose(dens[0].bandwidth, __import__("statistics").stdev([2, 3, 3, 4, 5, 8, 13]) * 7 ** -0.2)


def test_weekdays_always_seven(spark):
    rows = [discharge("1", day="SUN"), discharge("2", day="SUN"), discharge("3", day="mon"), discharge("4", day=None)]
    out = cohorts.admit_weekday_counts(frame(spark, rows)).collect()
    assert [(r.admit_day_of_week, r.day_order, r.admissions) for r in out] == [
        ("SUN", 1, 2), ("MON", 2, 0), ("TUE", 3, 0), ("WED", 4, 0), ("THU", 5, 0), ("FRI", 6, 0), ("SAT", 7, 0)]


def test_profile_equals_long_crosstab(spark):
    rows = [discharge(f"p{i}", los=str(i % 7), gender="FMU"[i % 3], payer=["Medicare", "Medicaid"][i % 2],
                      disposition="Expired" if i % 5 == 0 else "Home", drg=100 + i % 2) for i in range(30)]
    prepared = preparation.prepared_rows(frame(spark, rows))
    wide = {(r.discharge_year, r.facility_id, r.apr_drg_code_with_description): r.asDict()
            for r in mortality.statewide_drg_profile(prepared).collect()}
    long = mortality.drg_category_crosstab(prepared).collect()
    prefixes = {"age_group": "year: ", "severity": "APR severity: ", "mortality_risk": "mortality risk: ",
                "gender": "gender: ", "payer": "ins: "}
    for r in long:
        key = (r.discharge_year, r.facility_id, r.apr_drg_code_with_description)
        assert wide[key][prefixes[r.dimension] + r.category] == r.discharges
    for key, w in wide.items():
        assert w["gender: F"] + w["gender: M"] + w["gender: U"] == w["number_of_discharges"]
        assert w["ins: Self-Pay"] == 0
    stats = {(r.discharge_year, r.apr_drg_code_with_description): r
             for r in mortality.statewide_drg_mortality(prepared).collect()}
    for (year, _, drg), w in wide.items():
        assert stats[(year, drg)].deaths == w["in_hospital_mortality_sum"]


def test_mortality_short_lists(spark):
    rows = [discharge(f"{n}{i}", name=n, disposition="Expired" if i < d else "Home")
            for n, total, d in [("A", 4, 2), ("B", 2, 1), ("C", 5, 1)] for i in range(total)]
    df = frame(spark, rows)
    assert [r.facility_name for r in mortality.facility_mortality(df, top=2).orderBy("rate_rank").collect()] == ["A", "B"]
    big = mortality.facility_mortality(df, min_discharges=4).collect()
    assert sorted((r.facility_name, r.rate_rank) for r in big) == [("A", 1), ("C", 3)]


def test_wide_drug_matrix_takes_explicit_columns(spark):
    from carelens.plans.prescribers import wide_drug_matrix

    # a drug name with a dot, made up for the test
    long = spark.createDataFrame([(1, "A.B", 5), (1, "C", 7), (2, "C", 3)], "npi long, drug_name string, total_claim_count long")
    wide = {r.npi: r.asDict() for r in wide_drug_matrix(long, ["A.B", "C", "D"]).collect()}
    assert wide[2]["A.B"] == 0 and wide[1]["A.B"] == 5 and wide[1]["D"] == 0 and wide[2]["C"] == 3
