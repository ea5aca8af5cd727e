"""Reading the landed tables.

Each table is one Parquet dataset below a root folder, named after the table.
Reads declare nothing beyond the path: Parquet carries its schema, and
filters and projections applied later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "discharges",
    "facilities",
    "prescriptions",
    "provider_registry",
    "portal_pages",
    "dataset_catalog",
    "extract_manifest",
    "patient_stays",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def discharges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "discharges")


def prescriptions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prescriptions")
