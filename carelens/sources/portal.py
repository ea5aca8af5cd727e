"""Landing raw portal page responses.

The portal serves a dataset in offset/limit pages of JSON records.  The
landed ``portal_pages`` table holds every fetch: failed fetches (non-200),
retries, restarted runs that fetch a page twice, and runs that stopped
early.  Landing keeps, per run and offset, the latest successful fetch,
parses its body with a declared all-text record schema, and keeps each
record once per run (at its lowest page offset, since a page can start with
the previous page's last record when the dataset shifted during paging).

Bodies are large (up to about a megabyte), so the latest-fetch choice is a
semi join against a small ``(run, offset, fetched_at)`` aggregate: the bodies
are read once and never shuffled unless that aggregate is too large to
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.session import new_run_folder
from carelens.sources.tables import read_table

# Record fields kept from each JSON record besides ":id" (landed as text).
RECORD_FIELDS = [
    "discharge_year", "facility_id", "facility_name", "age_group", "gender", "length_of_stay",
    "patient_disposition", "admit_day_of_week", "ccs_procedure_code", "apr_drg_code", "apr_drg_description",
    "apr_mdc_code", "apr_mdc_description", "apr_severity_of_illness_code", "apr_severity_of_illness_description",
    "apr_risk_of_mortality", "source_of_payment_1", "total_charges",
]
RECORD_ID = ":id"

# Every field as text: a quoted value stays verbatim, a bare number keeps its
# literal text, and a missing field or JSON null is null.
RECORD_SCHEMA = T.ArrayType(T.StructType(
    [T.StructField(RECORD_ID, T.StringType())] + [T.StructField(f, T.StringType()) for f in RECORD_FIELDS]))

LANDED_COLUMNS = ["run_id", "dataset_tag", "page_offset", "row_id"] + RECORD_FIELDS


def latest_ok_pages(pages: DataFrame) -> DataFrame:
    """Per (run_id, page_offset), the successful fetch with the latest ``fetched_at``."""
    ok = pages.where(F.col("http_status") == 200)
    latest = ok.groupBy("run_id", "page_offset").agg(F.max("fetched_at").alias("fetched_at"))
    return ok.join(latest, ["run_id", "page_offset", "fetched_at"], "left_semi")


# From one bare number to the next, over whole strings, so that digits inside strings stay.
BARE_NUMBER = r'''\G((?:[^"\-0-9]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*+)'''


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with the array of their records instead of the body.

    Bare numbers are quoted before parsing, because the parser would rewrite them
    (1.50 as 1.5) when it reads them as text.
    """
    body = F.regexp_replace("body", BARE_NUMBER, '$1"$2"')
    return pages.select("run_id", "dataset_tag", "page_offset", "fetched_at", F.from_json(body, RECORD_SCHEMA).alias("records"))


def page_records(parsed: DataFrame) -> DataFrame:
    """One row per record of the parsed pages, with its position in the page."""
    rows = parsed.select("run_id", "dataset_tag", "page_offset", F.posexplode("records").alias("_pos", "_r"))
    return rows.select("run_id", "dataset_tag", "page_offset", "_pos",
                       F.col("_r").getField(RECORD_ID).alias("row_id"),
                       *[F.col("_r").getField(f).alias(f) for f in RECORD_FIELDS])


def first_occurrence(records: DataFrame) -> DataFrame:
    """Each record once per run: the occurrence at the lowest page offset (then page position)."""
    w = Window.partitionBy("run_id", "row_id").orderBy("page_offset", "_pos")
    return (records.withColumn("_occ", F.row_number().over(w)).where(F.col("_occ") == 1)
            .select(*LANDED_COLUMNS))


def land_pages(pages: DataFrame) -> DataFrame:
    """Landed records: latest successful fetch per page, parsed, each record once per run."""
    return first_occurrence(page_records(parsed_pages(latest_ok_pages(pages))))


LAND_PORTAL_PAGES_SQL = r"""
WITH latest AS (
  SELECT * FROM portal_pages WHERE http_status = 200
  QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY run_id, page_offset)),
recs AS (
  SELECT run_id, dataset_tag, page_offset, unnest(json_extract(body, '$[*]')) AS rec,
         unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
  FROM latest),
flat AS (
  SELECT run_id, dataset_tag, page_offset, pos, json_extract_string(rec, '$.":id"') AS row_id,
""" + ",\n".join(f"    json_extract_string(rec, '$.{f}') AS {f}" for f in RECORD_FIELDS) + r"""
  FROM recs)
SELECT """ + ", ".join(LANDED_COLUMNS) + r""" FROM flat
QUALIFY row_number() OVER (PARTITION BY run_id, row_id ORDER BY page_offset, pos) = 1"""


def land_portal_pages(pages: DataFrame, out_path: str) -> DataFrame:
    """Land the pages as a Parquet table at ``out_path`` and return it."""
    land_pages(pages).write.mode("overwrite").parquet(out_path)
    return pages.sparkSession.read.parquet(out_path)


def land_portal_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the pages as a Parquet table at ``out_path`` and return it.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return land_portal_pages(read_table(spark, root, "portal_pages"), new_run_folder(spark, "landed") + "/records")


# --- completeness -------------------------------------------------------------------

PAGE_COMPLETENESS_CHECK_SQL = r"""
WITH per_offset AS (
  SELECT run_id, page_offset, max(page_limit) AS page_limit,
         count(*) FILTER (WHERE http_status = 200) AS ok_fetches,
         count(DISTINCT fetched_at) FILTER (WHERE http_status = 200) AS ok_versions,
         arg_max(json_array_length(body), fetched_at) FILTER (WHERE http_status = 200) AS n_records
  FROM portal_pages GROUP BY run_id, page_offset),
runs AS (
  SELECT run_id, min(dataset_tag) AS dataset_tag, max(page_limit) AS page_limit FROM portal_pages GROUP BY run_id),
agg AS (
  SELECT run_id, coalesce(sum(n_records) FILTER (WHERE ok_fetches > 0), 0) AS records,
         max(page_offset) FILTER (WHERE ok_fetches > 0) AS last_offset,
         count(*) FILTER (WHERE ok_fetches = 0) AS failed_offsets,
         count(*) FILTER (WHERE ok_versions > 1) AS refetched,
         count(*) FILTER (WHERE ok_fetches > 0) AS ok_offsets,
         bool_and(page_offset % page_limit = 0) FILTER (WHERE ok_fetches > 0) AS aligned,
         arg_max(n_records, page_offset) FILTER (WHERE ok_fetches > 0) AS last_records
  FROM per_offset GROUP BY run_id),
full_pages AS (
  SELECT p.run_id, count(*) FILTER (WHERE p.ok_fetches > 0 AND p.page_offset < a.last_offset
                                     AND p.n_records = p.page_limit) AS n_full
  FROM per_offset p JOIN agg a USING (run_id) GROUP BY p.run_id)
SELECT r.run_id, r.dataset_tag, r.page_limit, CAST(a.records AS BIGINT) AS records, a.last_offset,
       a.failed_offsets, a.refetched,
       coalesce(a.ok_offsets > 0 AND a.aligned AND a.ok_offsets = a.last_offset // r.page_limit + 1
                AND f.n_full = a.ok_offsets - 1 AND a.last_records < r.page_limit, false) AS complete
FROM runs r JOIN agg a USING (run_id) JOIN full_pages f USING (run_id)"""


def page_completeness_check(pages: DataFrame) -> DataFrame:
    """Per run: records landed, last offset, failed and refetched offsets, and whether the read is whole.

    A read is complete when every offset ``0, L, 2L, ...`` up to the last
    successful one has a successful fetch, every page but the last holds
    exactly ``L`` records and the last holds fewer (possibly none).
    """
    ok = F.col("http_status") == 200
    per_offset = pages.groupBy("run_id", "page_offset").agg(
        F.max("page_limit").alias("_limit"),
        F.count_if(ok).alias("_ok"),
        F.count_distinct(F.when(ok, F.col("fetched_at"))).alias("_versions"),
        F.max_by(F.when(ok, F.json_array_length("body")), F.when(ok, F.col("fetched_at"))).alias("_n"))
    has_ok = F.col("_ok") > 0
    runs = pages.groupBy("run_id").agg(F.min("dataset_tag").alias("dataset_tag"),
                                       F.max("page_limit").alias("page_limit"))
    agg = per_offset.groupBy("run_id").agg(
        F.coalesce(F.sum(F.when(has_ok, F.col("_n"))), F.lit(0)).cast("bigint").alias("records"),
        F.max(F.when(has_ok, F.col("page_offset"))).alias("last_offset"),
        F.count_if(~has_ok).alias("failed_offsets"),
        F.count_if(F.col("_versions") > 1).alias("refetched"),
        F.count_if(has_ok).alias("_ok_offsets"),
        F.min(F.when(has_ok, F.col("page_offset") % F.col("_limit") == 0)).alias("_aligned"),
        F.max_by(F.when(has_ok, F.col("_n")), F.when(has_ok, F.col("page_offset"))).alias("_last_n"))
    # Full pages below the last offset: one row per page joined to its run's last offset.
    full_pages = (per_offset.join(agg.select("run_id", "last_offset"), "run_id")
                  .groupBy("run_id").agg(F.count_if(
                      has_ok & (F.col("page_offset") < F.col("last_offset")) & (F.col("_n") == F.col("_limit"))
                  ).alias("_full")))
    full = F.col("_full")
    out = runs.join(agg, "run_id").join(full_pages, "run_id")
    complete = ((F.col("_ok_offsets") > 0) & F.col("_aligned")
                & (F.col("_ok_offsets") == F.floor(F.col("last_offset") / F.col("page_limit")) + 1)
                & (full == F.col("_ok_offsets") - 1) & (F.col("_last_n") < F.col("page_limit")))
    return out.select("run_id", "dataset_tag", "page_limit", "records", "last_offset", "failed_offsets",
                      "refetched", F.coalesce(complete, F.lit(False)).alias("complete"))


def page_completeness_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Per run: records landed, last offset, failed and refetched offsets, and whether the read is whole.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return page_completeness_check(read_table(spark, root, "portal_pages"))


# --- stacking yearly extracts ----------------------------------------------------------

TRANSPLANT_QUERY = "ccs_procedure_code=105"

STACK_YEAR_EXTRACTS_SQL = "WITH l AS (" + LAND_PORTAL_PAGES_SQL.replace(
    "WHERE http_status = 200", "WHERE http_status = 200 AND query = 'ccs_procedure_code=105'") + r""")
SELECT l.run_id, l.row_id, l.dataset_tag, c.data_year AS discharge_year, l.facility_id, l.facility_name,
       l.length_of_stay, l.patient_disposition
FROM l JOIN dataset_catalog c ON c.dataset_tag = l.dataset_tag AND c.subject = 'inpatient_discharges'"""


def stack_year_extracts(pages: DataFrame, catalog: DataFrame, query: str = TRANSPLANT_QUERY) -> DataFrame:
    """Stack the landed per-year extracts of one portal filter, tagging rows with the catalog's year.

    The record's own year is replaced by the dataset's year; records from
    datasets not in the catalog are dropped; repeats across runs stay.
    """
    landed = land_pages(pages.where(F.col("query") == query))
    years = catalog.where(F.col("subject") == "inpatient_discharges").select(
        "dataset_tag", F.col("data_year").alias("_year"))
    return landed.join(years, "dataset_tag").select(
        "run_id", "row_id", "dataset_tag", F.col("_year").cast("int").alias("discharge_year"),
        "facility_id", "facility_name", "length_of_stay", "patient_disposition")


def stack_year_extracts_job(spark: SparkSession, root: str) -> DataFrame:
    """Stack the landed per-year extracts of one portal filter, tagging rows with the catalog's year.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return stack_year_extracts(read_table(spark, root, "portal_pages"), read_table(spark, root, "dataset_catalog"))
