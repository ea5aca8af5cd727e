"""Streaming jobs over landed files.

``source`` is a folder of Parquet files (new files are new arrivals);
``glob`` optionally restricts which file names in it belong to the stream.
Jobs run with an ``availableNow`` trigger by default: they process what has
arrived, in micro-batches of ``max_files`` files, and stop; started again
with the same checkpoint they continue with files not yet seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelens.functions import expired_flag, safe_ratio
from carelens.operators.current import latest_versions
from carelens.operators.merge import (
    append_part,
    merge_current_discharges,
    merge_latest,
    part_path,
    read_current,
    read_latest,
    remove_own_parts,
    stored_parts,
)
from carelens.sources.paged import saved_page_stream
from carelens.sources.portal import LAND_PORTAL_PAGES_SQL, first_occurrence, page_records, parsed_pages

PAGE_KEY = ["run_id", "page_offset"]
#: So many older totals stay for those who are still reading them.
KEPT_TOTALS = 12


def _file_stream(spark: SparkSession, source: str, schema: StructType, glob: str | None,
                 max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


# --- current discharges ------------------------------------------------------------------

def stream_current_discharges(spark: SparkSession, source: str, schema: StructType, table_path: str,
                              checkpoint: str, glob: str | None = None, max_files: int | None = None,
                              available_now: bool = True) -> None:
    """Upsert every micro-batch of landed discharge rows into the current table by ``row_id``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_current_discharges(batch, table_path)

    _run(_file_stream(spark, source, schema, glob, max_files), handle, checkpoint, available_now)


# --- running mortality -----------------------------------------------------------------------

def mortality_deltas(batch: DataFrame, current: DataFrame | None) -> DataFrame:
    """Changes to (year, facility) discharge and death counts caused by a batch.

    The batch's newest version of each record adds to its group; the stored
    version it replaces, if any, is taken away from its group.  Versions not
    newer than the stored one change nothing, so copies count once.
    """
    newest = latest_versions(batch, "row_id", "updated_at").select(
        "row_id", "updated_at", "discharge_year", "facility_id", expired_flag().alias("dead"))
    if current is None:
        changed, replaced = newest, None
    else:
        old = current.select("row_id", F.col("updated_at").alias("_old_at"),
                             F.col("discharge_year").alias("_old_year"), F.col("facility_id").alias("_old_fac"),
                             expired_flag().alias("_old_dead"))
        joined = newest.join(old, "row_id", "left")
        changed = joined.where(F.col("_old_at").isNull() | (F.col("updated_at") > F.col("_old_at")))
        replaced = changed.where(F.col("_old_at").isNotNull()).select(
            F.col("_old_year").alias("discharge_year"), F.col("_old_fac").alias("facility_id"),
            F.lit(-1).alias("d_discharges"), F.when(F.col("_old_dead"), -1).otherwise(0).alias("d_deaths"))
    added = changed.select("discharge_year", "facility_id", F.lit(1).alias("d_discharges"),
                           F.when(F.col("dead"), 1).otherwise(0).alias("d_deaths"))
    deltas = added if replaced is None else added.unionByName(replaced)
    return (deltas.where(F.col("facility_id").isNotNull()).groupBy("discharge_year", "facility_id")
            .agg(F.sum("d_discharges").cast("bigint").alias("d_discharges"),
                 F.sum("d_deaths").cast("bigint").alias("d_deaths")))


def stream_facility_mortality(spark: SparkSession, source: str, schema: StructType, state_root: str,
                              checkpoint: str, glob: str | None = None, max_files: int | None = None,
                              available_now: bool = True) -> None:
    """Maintain running mortality per facility and year from the discharge stream.

    State lives in two tables below ``state_root``: ``current`` (newest version
    per record) and ``totals`` (counts per facility-year after each micro-batch).  A
    micro-batch first adds its changes, computed against the stored versions of its
    records, to the last totals, then upserts its records.  A replayed batch whose
    totals are complete skips that step, and the upsert may run twice, so a restart
    never counts a record twice.  Late rows and revisions are applied whenever they arrive.
    Totals name the stream that its checkpoint belongs to, so a new checkpoint may
    start over the state of a stream that has ended and reads everything again without counting it again.
    """
    current_path, totals_path = f"{state_root}/current", f"{state_root}/totals"
    groups = ["discharge_year", "facility_id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        done = stored_parts(session, totals_path)
        label = f"{session.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        if label not in [known for _, known in done]:
            changes = mortality_deltas(batch, read_latest(session, current_path, ["row_id"], "updated_at", only=batch))
            totals = changes.withColumnsRenamed({"d_discharges": "discharges", "d_deaths": "deaths"})
            if done:
                totals = totals.unionByName(session.read.parquet(part_path(totals_path, *done[-1])))
            totals = totals.groupBy(*groups).agg(F.sum("discharges").alias("discharges"), F.sum("deaths").alias("deaths"))
            append_part(totals, totals_path, label)
            remove_own_parts(session, totals_path, done[-KEPT_TOTALS:][0][0] if done else 0)
        merge_current_discharges(batch, current_path)
        batch.unpersist()

    _run(_file_stream(spark, source, schema, glob, max_files), handle, checkpoint, available_now)


# --- landing portal pages ---------------------------------------------------------------------

def stream_land_portal_pages(spark: SparkSession, source: str, schema: StructType, state_root: str,
                             checkpoint: str, glob: str | None = None, max_files: int | None = None,
                             available_now: bool = True) -> None:
    """Land page responses as they arrive; a later refetch replaces the records of the earlier one.

    ``<state_root>/pages`` keeps the parsed records of the latest successful fetch
    per run and offset.  A micro-batch upserts its successful fetches, so the
    result does not depend on arrival order, batch size or restarts, and a page that
    is refetched empty loses its records.
    """
    _run(_file_stream(spark, source, schema, glob, max_files), _page_handler(state_root), checkpoint, available_now)


def _page_handler(state_root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_latest(parsed_pages(batch.where(F.col("http_status") == 200)), f"{state_root}/pages", PAGE_KEY, "fetched_at")

    return handle


def stream_land_saved_pages(spark: SparkSession, location: str, state_root: str, checkpoint: str,
                            max_files: int | None = None, available_now: bool = True) -> None:
    """Like ``stream_land_portal_pages``, from the response files that a portal client saves below ``location``."""
    _run(saved_page_stream(spark, location, max_files), _page_handler(state_root), checkpoint, available_now)


def read_landed_records(spark: SparkSession, state_root: str) -> DataFrame:
    """The records of all landed pages, each once per run."""
    return first_occurrence(page_records(read_latest(spark, f"{state_root}/pages", PAGE_KEY, "fetched_at")))


def read_current_discharges(spark: SparkSession, table_path: str) -> DataFrame:
    return read_current(spark, table_path)


def read_running_mortality(spark: SparkSession, state_root: str) -> DataFrame:
    """Discharges, deaths and rate per facility and year after the last complete micro-batch."""
    last = stored_parts(spark, f"{state_root}/totals")[-1]
    return spark.read.parquet(part_path(f"{state_root}/totals", *last)).where(F.col("discharges") > 0).select(
        "discharge_year", "facility_id", "discharges", "deaths", safe_ratio("deaths", "discharges").alias("rate"))


# --- jobs over a table folder ---------------------------------------------------------------------

def _table_stream_args(spark: SparkSession, root: str, name: str) -> tuple[str, StructType, str | None]:
    """Folder, schema and file name pattern of a table that is stored as one file or as a folder of files."""
    table = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(table).schema
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return table, schema, None
    return root, schema, f"{name}.parquet"


def stream_current_discharges_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the discharge table into a current table, run twice to show a restart adds nothing."""
    from carelens.session import new_run_folder

    work = new_run_folder(spark, "stream-current")
    source, schema, glob = _table_stream_args(spark, root, "discharges")
    for _ in range(2):
        stream_current_discharges(spark, source, schema, f"{work}/current", f"{work}/checkpoint", glob)
    return read_current_discharges(spark, f"{work}/current").select(
        "row_id", "created_at", "updated_at", "discharge_year", "facility_id", "facility_name", "length_of_stay",
        "patient_disposition", "apr_drg_code", "apr_severity_of_illness_code", "source_of_payment_1")


def stream_facility_mortality_job(spark: SparkSession, root: str) -> DataFrame:
    """Running facility-year mortality from the discharge stream, run twice to show a restart adds nothing."""
    from carelens.session import new_run_folder

    work = new_run_folder(spark, "stream-mortality")
    source, schema, glob = _table_stream_args(spark, root, "discharges")
    for _ in range(2):
        stream_facility_mortality(spark, source, schema, f"{work}/state", f"{work}/checkpoint", glob)
    return read_running_mortality(spark, f"{work}/state")


def stream_land_portal_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the page table as a stream, run twice to show a restart adds nothing."""
    from carelens.session import new_run_folder

    work = new_run_folder(spark, "stream-pages")
    source, schema, glob = _table_stream_args(spark, root, "portal_pages")
    for _ in range(2):
        stream_land_portal_pages(spark, source, schema, f"{work}/state", f"{work}/checkpoint", glob)
    return read_landed_records(spark, f"{work}/state")


# --- the same results stated in SQL over the whole tables -------------------------------------

STREAM_CURRENT_DISCHARGES_SQL = r"""
SELECT row_id, created_at, updated_at, discharge_year, facility_id, facility_name, length_of_stay,
       patient_disposition, apr_drg_code, apr_severity_of_illness_code, source_of_payment_1
FROM discharges QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY updated_at DESC) = 1"""

STREAM_FACILITY_MORTALITY_SQL = r"""
WITH cur AS (SELECT * FROM discharges QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY updated_at DESC) = 1)
SELECT discharge_year, facility_id, count(*) AS discharges,
       count(*) FILTER (WHERE patient_disposition = 'Expired') AS deaths,
       count(*) FILTER (WHERE patient_disposition = 'Expired') / count(*) AS rate
FROM cur WHERE facility_id IS NOT NULL GROUP BY discharge_year, facility_id"""

STREAM_LAND_PORTAL_PAGES_SQL = LAND_PORTAL_PAGES_SQL
