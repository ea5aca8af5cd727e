"""Statewide extract runs: current-table upserts, incremental facility-year extracts and run manifests.

The statewide profile is one distributed job grouped by year, facility and
DRG.  Its outputs are written partitioned by ``discharge_year`` and
``facility_id``, so that a facility-year is one folder; an incremental run
rewrites only the facility-years it has to, and a manifest records each
processed facility-year with the folders of its extract and its summary.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelens.operators.compare import count_differences
from carelens.operators.current import current_discharges, latest_versions
from carelens.operators.merge import append_part, merge_current_discharges, part_path, read_current, stored_parts, subfolders
from carelens.plans.mortality import statewide_drg_profile
from carelens.plans.preparation import CURRENT_DISCHARGES_SQL, PREPARED_DISCHARGES_SQL, prepared_rows
from carelens.session import new_run_folder, stored_table
from carelens.sources.files import read_csv_table, read_csv_tables, stack_frames, write_csv_table
from carelens.sources.tables import read_table

DISCHARGE_COLUMNS = [
    "row_id", "created_at", "updated_at", "discharge_year", "health_service_area", "hospital_county", "facility_id",
    "facility_name", "age_group", "zip_code_3_digits", "gender", "race", "length_of_stay", "type_of_admission",
    "patient_disposition", "admit_day_of_week", "ccs_procedure_code", "ccs_procedure_description", "apr_drg_code",
    "apr_drg_description", "apr_mdc_code", "apr_mdc_description", "apr_severity_of_illness_code",
    "apr_severity_of_illness_description", "apr_risk_of_mortality", "apr_medical_surgical_description",
    "source_of_payment_1", "source_of_payment_2", "total_charges",
]

FACILITY_YEAR = ["discharge_year", "facility_id"]


# --- current table -----------------------------------------------------------------

DISCHARGES_CURRENT_MERGE_SQL = "WITH " + CURRENT_DISCHARGES_SQL + """
SELECT """ + ", ".join(DISCHARGE_COLUMNS) + " FROM cur"


def arrival_batches(landed: DataFrame) -> list[DataFrame]:
    """Split landed rows into batches by the UTC year they arrived (``created_at``), oldest first.

    Each batch is a half-open timestamp range, which the Parquet scan can
    check against row-group statistics, so a batch reads only the row
    groups that may hold its rows.  The batch list is bounded by the number
    of arrival years.
    """
    bounds = landed.agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi")).first()
    if bounds["lo"] is None:
        return []
    utc = dt.timezone.utc

    def start(year: int) -> dt.datetime:
        return dt.datetime(year, 1, 1, tzinfo=utc)

    first, last = bounds["lo"].astimezone(utc).year, bounds["hi"].astimezone(utc).year
    return [landed.where((F.col("created_at") >= F.lit(start(y))) & (F.col("created_at") < F.lit(start(y + 1))))
            for y in range(first, last + 1)]


def discharges_current_merge(batches: list[DataFrame], table_path: str, rerun_first: bool = True) -> DataFrame:
    """Merge batches one after another into the current table; optionally merge the first one again.

    Re-running a batch is a no-op, which the second merge of the first batch
    exercises.  Returns the stored table.
    """
    for b in batches:
        merge_current_discharges(b, table_path)
    if rerun_first and batches:
        merge_current_discharges(batches[0], table_path)
    spark = batches[0].sparkSession if batches else None
    return read_current(spark, table_path).select(*DISCHARGE_COLUMNS)


def discharges_current_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge batches one after another into the current table; optionally merge the first one again.

    Reads the tables under ``root`` and uses the default parameters.
    """
    landed = read_table(spark, root, "discharges")
    return discharges_current_merge(arrival_batches(landed), new_run_folder(spark, "current") + "/discharges")


# --- incremental extracts ---------------------------------------------------------------

INCREMENTAL_FACILITY_EXTRACT_SQL = "WITH " + CURRENT_DISCHARGES_SQL + """,
wanted AS (SELECT DISTINCT facility_id, discharge_year FROM cur
           WHERE facility_id IS NOT NULL AND discharge_year IN (2014)),
m AS (SELECT facility_id, discharge_year, extracted_at, status FROM extract_manifest
      QUALIFY row_number() OVER (PARTITION BY facility_id, discharge_year ORDER BY extracted_at DESC) = 1)
SELECT w.facility_id, w.discharge_year, CASE WHEN m.status = 'ok' THEN 'reuse' ELSE 'extract' END AS action,
       m.extracted_at AS prior_extracted_at
FROM wanted w LEFT JOIN m USING (facility_id, discharge_year)"""


def extract_plan(current: DataFrame, manifest: DataFrame, years: list[int], refresh: bool = False) -> DataFrame:
    """Per wanted facility-year: ``reuse`` a stored extract whose latest manifest entry is ok, else ``extract``."""
    wanted = (current.where(F.col("facility_id").isNotNull() & F.col("discharge_year").isin(list(years)))
              .select("facility_id", "discharge_year").distinct())
    latest = latest_versions(manifest.select("facility_id", "discharge_year", "extracted_at", "status"),
                             ["facility_id", "discharge_year"], "extracted_at")
    plan = wanted.join(latest, ["facility_id", "discharge_year"], "left")
    reuse = F.lit(not refresh) & F.coalesce(F.col("status") == "ok", F.lit(False))
    return plan.select("facility_id", "discharge_year",
                       F.when(reuse, F.lit("reuse")).otherwise(F.lit("extract")).alias("action"),
                       F.col("extracted_at").alias("prior_extracted_at"))


def stored_manifest(spark: SparkSession, store_root: str) -> DataFrame | None:
    """All entries of the store's own manifest; entries whose extract is gone have the status ``missing``."""
    parts = stored_parts(spark, f"{store_root}/manifest")
    if not parts:
        return None
    entries = spark.read.parquet(*(part_path(f"{store_root}/manifest", *p) for p in parts))
    runs = [part_path(f"{store_root}/extracts", *p) for p in stored_parts(spark, f"{store_root}/extracts")]
    found = None
    for run in runs:
        one = spark.read.schema("discharge_year int, facility_id int").parquet(run).select(F.lit(run).alias("run"), *FACILITY_YEAR).distinct()
        found = one if found is None else found.union(one)
    if found is None:
        return entries.withColumn("status", F.lit("missing"))
    there = found.withColumn("_there", F.lit(True))
    return entries.join(there, ["run", *FACILITY_YEAR], "left").withColumn(
        "status", F.when((F.col("status") == "ok") & F.col("_there").isNull(), "missing").otherwise(F.col("status"))).drop("_there")


def by_facility_year(df: DataFrame) -> DataFrame:
    """Gather each facility-year for writing; Spark splits those that are too large for one task."""
    return df.hint("rebalance", *FACILITY_YEAR)


def run_incremental_extract(current: DataFrame, manifest: DataFrame, store_root: str, years: list[int],
                            refresh: bool = False, now: dt.datetime | None = None) -> DataFrame:
    """Rebuild only the facility-years marked ``extract`` and record them in the store's manifest.

    Each run writes its prepared rows and DRG summaries to numbered folders of its
    own below ``extracts`` and ``summaries``, so what is stored stays untouched, and the
    manifest names the folders that count.  It lists the facility-years that were
    written; one that had an extract and has no rows any more gets the status
    ``empty``.  The next run reads the given manifest plus the store's entries, so a
    second run without new data writes nothing, and an extract that was lost is
    rebuilt.  Returns the plan.
    """
    spark = current.sparkSession
    own = stored_manifest(spark, store_root)
    if own is not None:
        manifest = manifest.unionByName(own, allowMissingColumns=True)
    append_part(extract_plan(current, manifest, years, refresh), f"{store_root}/plans", "plan")
    plan = spark.read.parquet(part_path(f"{store_root}/plans", *stored_parts(spark, f"{store_root}/plans")[-1]))
    todo = plan.where(F.col("action") == "extract")
    if todo.isEmpty():
        return plan
    extracts, summaries = f"{store_root}/extracts", f"{store_root}/summaries"
    run = max((n for n, _ in stored_parts(spark, extracts, complete=False) + stored_parts(spark, summaries, complete=False)), default=0) + 1
    extract, summary = part_path(extracts, run, "run"), part_path(summaries, run, "run")
    prepared = prepared_rows(current).join(todo.select(*FACILITY_YEAR), FACILITY_YEAR, "left_semi")
    by_facility_year(prepared).write.partitionBy(*FACILITY_YEAR).parquet(extract)
    written = spark.read.schema(prepared.schema).parquet(extract)
    by_facility_year(statewide_drg_profile(written)).write.partitionBy(*FACILITY_YEAR).parquet(summary)

    rows = written.select(*FACILITY_YEAR).distinct().withColumn("status", F.lit("ok"))
    entries = (todo.join(rows, FACILITY_YEAR, "left").where("status IS NOT NULL OR prior_extracted_at IS NOT NULL")
               .withColumn("status", F.coalesce("status", F.lit("empty"))))
    folder = lambda root: F.when(F.col("status") == "ok", F.format_string(
        f"{root}/discharge_year=%d/facility_id=%d", "discharge_year", "facility_id"))
    append_part(entries.select(
        "facility_id", "discharge_year", folder(extract).alias("extract_path"), folder(summary).alias("summary_path"),
        F.lit(now or dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("extracted_at"), "status",
        F.lit(None).cast("string").alias("error_message"), F.lit(extract).alias("run")), f"{store_root}/manifest", "entries")
    return plan


def incremental_facility_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild only the facility-years marked ``extract`` and record them in the store's manifest.

    Reads the tables under ``root`` and uses the default parameters.
    """
    current = current_discharges(read_table(spark, root, "discharges"))
    return run_incremental_extract(current, read_table(spark, root, "extract_manifest"),
                                   new_run_folder(spark, "extract-store"), [2014])


# --- statewide run and manifest -------------------------------------------------------------

def stored_rows(prepared: DataFrame, years: list[int] | None) -> DataFrame:
    """The prepared rows of some years, computed once and read back from the work folder."""
    rows = prepared if years is None else prepared.where(F.col("discharge_year").isin(list(years)))
    return stored_table(rows, "prepared")


def write_statewide(rows: DataFrame, out_root: str) -> DataFrame:
    """Write stored prepared rows and their DRG summaries as CSV per facility-year; returns the summaries."""
    summaries = statewide_drg_profile(rows)
    write_csv_table(by_facility_year(rows), f"{out_root}/extracts", FACILITY_YEAR)
    write_csv_table(by_facility_year(summaries), f"{out_root}/summaries", FACILITY_YEAR)
    return summaries


def statewide_run(prepared: DataFrame, out_root: str, years: list[int] | None = None) -> DataFrame:
    """Write per facility-year extracts and DRG summaries as CSV, and the run manifest as JSON.

    The prepared rows are computed once and stored; the extracts, the profile and
    the manifest read them from there.  The manifest lists every facility-year
    with the folders of its two outputs and is written next to them.
    Returns the manifest.
    """
    rows = stored_rows(prepared, years)
    write_statewide(rows, out_root)
    manifest = rows.select("facility_id", "discharge_year").distinct().select(
        F.format_string("%d_%d", "facility_id", "discharge_year").alias("manifest_key"),
        "facility_id", "discharge_year",
        F.format_string(f"{out_root}/extracts/discharge_year=%d/facility_id=%d", "discharge_year", "facility_id")
        .alias("facility_csv"),
        F.format_string(f"{out_root}/summaries/discharge_year=%d/facility_id=%d", "discharge_year", "facility_id")
        .alias("apr_drg_facility_csv"))
    manifest.write.mode("overwrite").json(f"{out_root}/manifest")
    spark = prepared.sparkSession
    return spark.read.schema(
        "manifest_key string, facility_id int, discharge_year int, facility_csv string, apr_drg_facility_csv string"
    ).json(f"{out_root}/manifest")


def run_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    """Write per facility-year extracts and DRG summaries as CSV, and the run manifest as JSON.

    Reads the tables under ``root`` and uses the default parameters.
    """
    prepared = prepared_rows(current_discharges(read_table(spark, root, "discharges")))
    return statewide_run(prepared, new_run_folder(spark, "statewide"), [2014])


# --- reloading a run ------------------------------------------------------------------------

# Nothing may differ, so the counts are those of the prepared rows.
EXTRACT_CSV_ROUND_TRIP_SQL = "WITH " + PREPARED_DISCHARGES_SQL + """
SELECT discharge_year, facility_id, count(*) AS extract_rows, CAST(sum(length_of_stay_number) AS BIGINT) AS extract_days,
       count_if(in_hospital_mortality)::BIGINT AS extract_deaths, CAST(0 AS BIGINT) AS extract_differences,
       count(DISTINCT apr_drg_code_with_description) AS summary_rows, count(*) AS summary_discharges,
       count_if(in_hospital_mortality)::BIGINT AS summary_deaths, CAST(0 AS BIGINT) AS summary_differences
FROM prep WHERE discharge_year = 2014 GROUP BY discharge_year, facility_id"""


def reload_schema(df: DataFrame, partitions: list[str]) -> StructType:
    """The columns of ``df`` as a partitioned CSV folder has them: the partition columns last."""
    return StructType([f for f in df.schema if f.name not in partitions] + [df.schema[p] for p in partitions])


def combine_summaries(spark: SparkSession, out_root: str, schema: StructType) -> DataFrame:
    """Reload a run's summaries year by year, stack them and write them as one CSV table below ``combined``.

    Years may differ in their columns, as a category column can be missing in one.
    """
    years = [int(name.split("=")[1]) for name in subfolders(spark, f"{out_root}/summaries") if name.startswith("discharge_year=")]
    frames = [read_csv_tables(spark, [f"{out_root}/summaries/discharge_year={y}"], schema).withColumn("discharge_year", F.lit(y)) for y in years]
    write_csv_table(stack_frames(frames), f"{out_root}/combined")
    return read_csv_tables(spark, [f"{out_root}/combined"], schema)


def extract_csv_round_trip(prepared: DataFrame, out_root: str, years: list[int] | None = None) -> DataFrame:
    """Write a statewide run's CSV files, reload them, and count what differs from the tables they came from.

    One row per facility-year with the rows, days and deaths of the reloaded extract, the
    same of the reloaded and combined summaries, and for both the number of lines that are
    missing, extra or changed.
    """
    spark = prepared.sparkSession
    rows = stored_rows(prepared, years)
    summaries = write_statewide(rows, out_root)
    extract = read_csv_table(spark, f"{out_root}/extracts", reload_schema(rows, FACILITY_YEAR))
    combined = combine_summaries(spark, out_root, summaries.schema) if not rows.isEmpty() else summaries
    deaths = F.col("in_hospital_mortality_sum")
    parts = [
        extract.groupBy(*FACILITY_YEAR).agg(
            F.count("*").alias("extract_rows"), F.sum("length_of_stay_number").alias("extract_days"),
            F.count_if("in_hospital_mortality").alias("extract_deaths")),
        count_differences(rows, extract, FACILITY_YEAR).withColumnRenamed("differences", "extract_differences"),
        combined.groupBy(*FACILITY_YEAR).agg(
            F.count("*").alias("summary_rows"), F.sum("number_of_discharges").alias("summary_discharges"), F.sum(deaths).alias("summary_deaths")),
        count_differences(summaries, combined, FACILITY_YEAR).withColumnRenamed("differences", "summary_differences"),
    ]
    joined = reduce(lambda a, b: a.join(b, FACILITY_YEAR, "full"), parts)
    return joined.select(*FACILITY_YEAR, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in joined.columns if c not in FACILITY_YEAR))


def extract_csv_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the 2014 run as CSV, reload it and compare."""
    prepared = prepared_rows(current_discharges(read_table(spark, root, "discharges")))
    return extract_csv_round_trip(prepared, new_run_folder(spark, "statewide"), [2014])
