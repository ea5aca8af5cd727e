"""Keeping one current version per record.

The discharge feed repeats records: exact copies and later revisions with a
newer ``updated_at``.  The current version of a record is its row with the
greatest ``updated_at``; copies with equal ``updated_at`` are identical, so
ties do not matter.

``latest_versions`` is a ``row_number() = 1`` window.  Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so each map task already
drops older versions it holds and only one row per record and task crosses
the network.  The shuffle is keyed by the record id, which is close to
unique, so no task receives a hot key.

``latest_of_repeated`` gives the same rows where most keys have a single one: it
finds the keys that repeat by their hashes, and only rows with those are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str | list[str] = "row_id", version: str = "updated_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


#: Bits of the filter that ``mark_likely`` broadcasts: 16 MB at any size of the data.
FILTER_BITS = 1 << 27


def mark_likely(df: DataFrame, wanted: DataFrame, key: str, mark: str) -> DataFrame:
    """Add ``mark``: true for the rows whose ``key`` is in ``wanted`` and a few others, else false or null.

    The wanted keys set bits in a filter of fixed size, which is broadcast, so ``df`` is not shuffled.
    """
    spot = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bucket, at, bits = f"{mark}_bucket", f"{mark}_at", f"{mark}_bits"
    marks = (wanted.select(spot.alias("spot")).distinct().groupBy(F.bitmap_bucket_number("spot").alias(bucket))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias(bits)))
    byte = F.conv(F.hex(F.substring(F.col(bits), (F.col(at) / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (df.withColumns({bucket: F.bitmap_bucket_number(spot), at: F.bitmap_bit_position(spot)})
            .join(F.broadcast(marks), bucket, "left").withColumn(mark, F.getbit(byte, F.col(at) % 8) == 1).select(*df.columns, mark))


def latest_of_repeated(df: DataFrame, key: str | list[str], version: str) -> DataFrame:
    """Like ``latest_versions``, but only rows whose key may have others are shuffled whole.

    ``df`` is read more than once and has to give the same rows each time.
    """
    keys = [key] if isinstance(key, str) else list(key)
    hashed = df.withColumn("_key_hash", F.xxhash64(*keys))
    repeated = hashed.groupBy("_key_hash").count().where("count > 1")
    marked = mark_likely(hashed, repeated, "_key_hash", "_repeats")
    alone = marked.where(~F.coalesce("_repeats", F.lit(False))).select(*df.columns)
    return alone.unionByName(latest_versions(marked.where("_repeats").select(*df.columns), keys, version))


def current_discharges(df: DataFrame) -> DataFrame:
    """Current discharge rows: per ``row_id`` the latest ``updated_at``."""
    return latest_versions(df, "row_id", "updated_at")


def current_rows_where(df: DataFrame, condition, key: str = "row_id", version: str = "updated_at") -> DataFrame:
    """Current versions of the records whose current version satisfies ``condition``.

    Only records with at least one version satisfying the condition can
    qualify, so a semi join keeps those records' versions before the newest one
    is chosen.  Spark broadcasts the ids or filters by them as their size allows.
    The condition is applied again to the current versions, so the result is exact.
    """
    ids = df.where(condition).select(key).distinct()
    return latest_versions(df.join(ids, key, "left_semi"), key, version).where(condition)


# Columns the prescriber analyses use; exact copies agree on all of them.
PRESCRIPTION_COLUMNS = [
    "npi", "nppes_provider_state", "specialty_desc", "drug_name", "generic_name", "total_claim_count",
    "total_drug_cost",
]


def distinct_prescriptions(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Prescription rows with exact copies removed, projected to the columns the analyses use.

    Copies agree on every column, so a hash ``distinct`` over the projection
    removes them; its partial aggregate collapses copies on every map task,
    so even a row copied a great many times crosses the network once per
    task.  The distinct rows are then hash-partitioned by ``npi``: that
    partitioning satisfies every later grouping that includes ``npi`` (per
    prescriber, per prescriber and generic, per prescriber and drug, share
    windows), so those aggregates and windows need no further shuffle.  A
    prescriber holds at most one row per specialty and drug, so no partition
    gets a hot key.
    """
    return df.select(*(columns or PRESCRIPTION_COLUMNS)).distinct().repartition("npi")
