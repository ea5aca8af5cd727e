"""Readmissions, patients per day and transfers on a few made-up stays with known answers."""

import datetime as dt

from carelens.plans.drug_patterns import atypical_prescribers
from carelens.plans.stays import daily_inpatient_census, readmission_proxy, transfer_linked_mortality

SCHEMA = "stay_id long, patient_id long, facility_id int, admission_date date, discharge_date date, apr_drg_code int, patient_disposition string"


def stays(spark, rows):
    day = lambda n: dt.date(2013, 12, 1) + dt.timedelta(n)
    return spark.createDataFrame([(i, p, f, day(a), day(d), 1, x) for i, p, f, a, d, x in rows], SCHEMA)


def test_readmissions(spark):
    rows = [(1, 7, 10, 0, 5, None), (2, 7, 20, 5, 8, "Home"), (3, 7, None, 38, 39, "Expired"),  # moved on day 5, again after exactly 30 days
            (4, 8, 10, 0, 1, "Home"), (5, 8, 10, 32, 33, "Home"),  # 31 days
            (6, None, 10, 0, 1, "Home"), (7, None, 10, 5, 6, "Home"), (8, 9, 30, 9, 4, "Home")]  # unknown patients; dates the wrong way round
    got = {(r.discharge_year, r.facility_id): (r.index_stays, r.readmissions) for r in readmission_proxy(stays(spark, rows + rows[:3])).collect()}
    assert got == {(2013, 10): (2, 0), (2013, 20): (1, 1), (2014, 10): (1, 0), (2013, 30): (1, 0)}


def test_census(spark):
    rows = [(1, 7, 10, 0, 3, None), (2, None, 10, 1, 2, None), (3, 7, 10, 5, 5, None), (4, 7, 10, 6, 4, None), (5, 7, None, 0, 9, None), (6, 7, 10, 7, 8, None)]
    got = sorted(((r.census_date - dt.date(2013, 12, 1)).days, r.patients, r.share_of_peak) for r in daily_inpatient_census(stays(spark, rows + rows[:1])).collect())
    assert got == [(0, 1, 0.5), (1, 2, 1.0), (2, 1, 0.5), (7, 1, 0.5)]


def test_deaths_after_transfers(spark):
    rows = [(1, 7, 10, 0, 5, "Moved"), (2, 7, None, 5, 8, "Moved"), (3, 7, 20, 6, 7, "Expired"), (4, 7, 20, 9, 9, "Home"),
            (5, None, 10, 0, 1, "Expired"), (6, None, 10, 1, 2, "Home"), (7, 8, None, 0, 1, "Expired")]
    got = {r.facility_id: tuple(r)[2:] for r in transfer_linked_mortality(stays(spark, rows + rows)).collect()}
    assert got == {10: (3, 1, 2, 1, 2 / 3), 20: (1, 0, 0, 0, 0.0)}


def test_only_prescriber_of_a_specialty_is_typical(spark):
    rows = [(1, "DC", "Alone", f"d{k}", f"g{k}", 11 + k, 1.0) for k in range(7)] + [(2, "DC", "Two", "d", "g1", 20, 1.0), (3, "DC", "Two", "d", "g2", 20, 1.0)]
    rx = spark.createDataFrame(rows, "npi long, nppes_provider_state string, specialty_desc string, drug_name string, generic_name string, total_claim_count long, total_drug_cost double")
    got = {r.npi: (r.distance, r.atypical_rank, r.leading_generic) for r in atypical_prescribers(rx).collect()}
    assert got == {1: (0.0, 1, "g0"), 2: (0.5 ** 0.5, 1, "g1"), 3: (0.5 ** 0.5, 2, "g2")}
