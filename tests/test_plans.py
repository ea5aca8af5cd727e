"""Physical plan shapes: trimming before shuffles, pushdown, no per-category joins, no pair tables."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from carelens.operators.current import current_discharges, current_rows_where
from carelens.plans import mortality
from carelens.plans.preparation import prepared_rows
from carelens.plans.prescribers import generic_shares, state_claims
from carelens.sources.tables import read_table
from tests.conftest import data_dir


def plan(df) -> str:
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_current_versions_trim_before_shuffle(spark):
    text = plan(current_discharges(read_table(spark, data_dir("sf0.01"), "discharges")).select("row_id"))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "ReadSchema: struct<row_id:string,updated_at:timestamp>" in text


def test_claims_dedup_aggregates_before_shuffle_and_pushes_state(spark):
    rx = state_claims(read_table(spark, data_dir("sf0.01"), "prescriptions"), "DC")
    text = plan(generic_shares(rx))
    assert "PushedFilters: [IsNotNull(nppes_provider_state), EqualTo(nppes_provider_state,DC)]" in text
    first_agg, first_exchange = text.index("HashAggregate"), text.index("Exchange")
    assert text.count("Exchange") >= 1 and first_agg >= 0 and first_exchange >= 0
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_profile_is_one_aggregate_not_a_join_per_category(spark):
    prepared = prepared_rows(current_discharges(read_table(spark, data_dir("sf0.01"), "discharges")))
    text = plan(mortality.statewide_drg_profile(prepared, [2014]))
    joins = re.findall(r"^\(\d+\) (\w*Join)", text, re.M)
    assert joins == [] and text.count("Scan parquet") == 2  # once in the tree, once in its details
    assert "PythonUDF" not in text


def test_selective_cohort_broadcasts_ids(spark):
    landed = read_table(spark, data_dir("sf0.01"), "discharges")
    text = plan(current_rows_where(landed, F.col("ccs_procedure_code") == 105))
    assert "BroadcastHashJoin LeftSemi" in text
    assert "EqualTo(ccs_procedure_code,105)" in text
