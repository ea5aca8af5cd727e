"""Upserts into a stored table: append each batch, read the newest version of every key.

A stored table is a folder of Parquet folders, numbered in the order of writing.
A merge appends its batch as a ``delta``; after ``COMPACT_AFTER`` of them it also
writes the whole table as a new ``base``, and readers start from the newest base.
A folder counts only when Spark has marked it complete, and nothing that readers need is
changed.  So a merge that is killed at any point leaves the table as it was, and merging
a batch twice, or batches in another order, gives the same table.  Reads and writes are
spread by key over as many tasks as the data needs.

A base is laid out in buckets by a hash of the key, about one per ``BUCKET_ROWS`` rows, and
its label holds their number.  Looking up the keys of a batch reads only their buckets and
the deltas since the base.

One writer at a time may merge into a table.  It removes folders that it wrote itself once
two newer bases exist, so a long-running job keeps two bases and their deltas, and a reader
has time for ``COMPACT_AFTER`` merges.  What earlier processes left below the newest base
is no longer read and may be removed by whoever looks after the storage.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.current import latest_of_repeated

COMPACT_AFTER = 12
BUCKET_ROWS = 4_000_000
#: More rows than these buckets take are spread over several files in each.
MOST_BUCKETS = 4096
BUCKET = "key_bucket"

#: The folders that this process has written.
_written: set[str] = set()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies below ``path``, in order; none if it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def stored_parts(spark: SparkSession, path: str, complete: bool = True) -> list[tuple[int, str]]:
    """Number and label of the folders ``<number>-<label>`` below ``path``, in order; by default only complete ones."""
    names = [m for name in subfolders(spark, path) if (m := re.fullmatch(r"(\d+)-(.+)", name))]
    return sorted((int(m[1]), m[2]) for m in names if not complete or "_SUCCESS" in subfolders(spark, f"{path}/{m[0]}"))


def part_path(path: str, number: int, label: str) -> str:
    return f"{path}/{number:08d}-{label}"


def append_part(df: DataFrame, path: str, label: str, *partition_by: str) -> None:
    """Write ``df`` as the next numbered folder below ``path``; what an interrupted write left keeps its number."""
    numbers = [n for n, _ in stored_parts(df.sparkSession, path, complete=False)]
    part = part_path(path, max(numbers, default=0) + 1, label)
    df.write.partitionBy(*partition_by).parquet(part)
    _written.add(part)


def remove_own_parts(spark: SparkSession, path: str, before: int) -> None:
    """Remove the folders below ``path`` with a number under ``before`` that this process has written."""
    for part in (part_path(path, *p) for p in stored_parts(spark, path) if p[0] < before):
        if part in _written:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(part)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            _written.discard(part)


def _buckets(label: str) -> int:
    """The number of buckets of a base, 0 for other folders."""
    return int(label.removeprefix("base-")) if label.startswith("base-") else 0


def _bucket_of(key: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def _compact(spark: SparkSession, table_path: str, key: list[str], version: str) -> None:
    """Write the newest version of every key as a new base."""
    rows = read_latest(spark, table_path, key, version)
    parts = -(-_stored_rows(spark, table_path).count() // BUCKET_ROWS) or 1
    buckets = min(parts, MOST_BUCKETS)
    spread = F.pmod(F.hash(*key), F.lit(-(-parts // buckets)))
    append_part(rows.withColumn(BUCKET, _bucket_of(key, buckets)).repartition(F.col(BUCKET), spread), table_path, f"base-{buckets}", BUCKET)


def merge_latest(batch: DataFrame, table_path: str, key: list[str], version: str) -> None:
    """Upsert ``batch`` into the table at ``table_path``, where the greatest ``version`` per ``key`` counts."""
    spark = batch.sparkSession
    append_part(latest_of_repeated(batch, key, version), table_path, "delta")
    parts = stored_parts(spark, table_path)
    if len(parts) >= COMPACT_AFTER and not any(_buckets(label) for _, label in parts[-COMPACT_AFTER:]):
        _compact(spark, table_path, key, version)
        bases = [n for n, label in stored_parts(spark, table_path) if _buckets(label)]
        if len(bases) > 1:
            remove_own_parts(spark, table_path, bases[-2])


def _stored_rows(spark: SparkSession, table_path: str, key: list[str] | None = None, only: DataFrame | None = None) -> DataFrame | None:
    """All rows since the newest base, without those in buckets that hold no ``key`` of ``only``; None if nothing is stored."""
    parts = stored_parts(spark, table_path)
    start = max((i for i, (_, label) in enumerate(parts) if _buckets(label)), default=-1)
    deltas = [part_path(table_path, *p) for p in parts[start + 1:]]
    rows = spark.read.parquet(*deltas) if deltas else None
    if start < 0:
        return rows
    base = spark.read.parquet(part_path(table_path, *parts[start]))
    if only is not None:
        touched = only.select(_bucket_of(key, _buckets(parts[start][1]))).distinct().collect()
        base = base.where(F.col(BUCKET).isin([r[0] for r in touched]))
    base = base.drop(BUCKET)
    return base if rows is None else base.unionByName(rows)


def read_latest(spark: SparkSession, table_path: str, key: list[str], version: str, only: DataFrame | None = None) -> DataFrame | None:
    """The newest version of every key, or of the keys in ``only``; None if nothing is stored yet."""
    rows = _stored_rows(spark, table_path, key, only)
    if rows is None:
        return None
    if only is not None:
        rows = rows.join(only.select(*key).distinct(), key, "left_semi")
    return latest_of_repeated(rows, key, version)


def merge_current_discharges(batch: DataFrame, table_path: str) -> None:
    """Upsert discharge rows into the current table by ``row_id``, newest ``updated_at`` winning."""
    merge_latest(batch, table_path, ["row_id"], "updated_at")


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored current discharge rows."""
    return read_latest(spark, table_path, ["row_id"], "updated_at")
