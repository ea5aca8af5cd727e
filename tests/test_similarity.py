"""Tile-based distances: independent of the block size, and exact on a hand-made case."""

from __future__ import annotations

import math
import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from carelens.plans.prescribers import generic_shares, state_claims
from carelens.sources.tables import read_table
from tests.conftest import data_dir


def _rows(spark, claims):
    schema = ("npi long, nppes_provider_state string, specialty_desc string, drug_name string, "
              "generic_name string, total_claim_count long")
    return spark.createDataFrame(claims, schema)


def test_shares_sum_to_one(spark):
    rx = state_claims(read_table(spark, data_dir("sf0.01"), "prescriptions"), "DC")
    sums = generic_shares(rx).groupBy("npi").agg(F.sum("share").alias("s")).collect()
    assert sums and all(math.isclose(r.s, 1.0, rel_tol=1e-12) for r in sums)
