"""Cleaning the discharge feed: current versions, validity, derived columns and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions import code_label, expired_flag, is_valid_stay, numeric_stay, top_coded_stay
from carelens.operators.current import current_discharges
from carelens.schemas import BREAKDOWNS
from carelens.session import new_run_folder
from carelens.sources.tables import read_table

# Current rows (latest updated_at per row_id), shared by the SQL statements below.
CURRENT_DISCHARGES_SQL = r"""
cur AS (
  SELECT * FROM discharges
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY updated_at DESC) = 1
)"""

# Valid current rows with the derived columns of the prepared table.
PREPARED_DISCHARGES_SQL = CURRENT_DISCHARGES_SQL + r""",
trimmed AS (
  SELECT *, regexp_replace(length_of_stay, '^\s+|\s+$', '', 'g') AS los_text FROM cur
),
prep AS (
  SELECT *,
    CASE WHEN los_text = '120 +' THEN 120 ELSE TRY_CAST(los_text AS INTEGER) END AS length_of_stay_number,
    coalesce(patient_disposition = 'Expired', false) AS in_hospital_mortality,
    right('0000' || CAST(facility_id AS VARCHAR), 4) || ' - ' || coalesce(facility_name, 'nan')
      AS facility_id_with_description,
    right('0000' || CAST(apr_drg_code AS VARCHAR), 4) || ' - ' || coalesce(apr_drg_description, 'nan')
      AS apr_drg_code_with_description,
    right('0000' || CAST(apr_mdc_code AS VARCHAR), 4) || ' - ' || coalesce(apr_mdc_description, 'nan')
      AS apr_mdc_code_with_description,
    right('0' || CAST(apr_severity_of_illness_code AS VARCHAR), 1) || ' - '
      || coalesce(apr_severity_of_illness_description, 'nan') AS apr_severity_of_illness_code_with_description
  FROM trimmed
  WHERE facility_id IS NOT NULL AND apr_drg_code IS NOT NULL AND apr_mdc_code IS NOT NULL
    AND apr_severity_of_illness_code IS NOT NULL
    AND (los_text = '120 +' OR regexp_matches(los_text, '^[0-9]+$'))
)"""

PREPARED_COLUMNS = [
    "row_id", "discharge_year", "facility_id", "length_of_stay_number", "in_hospital_mortality",
    "facility_id_with_description", "apr_drg_code_with_description", "apr_mdc_code_with_description",
    "apr_severity_of_illness_code_with_description",
]

PREPARE_DISCHARGES_SQL = "WITH " + PREPARED_DISCHARGES_SQL + """
SELECT """ + ", ".join(PREPARED_COLUMNS) + " FROM prep"

# Reasons for rejecting a row, in the order they are checked.
REJECT_ORDER = ["facility_id", "apr_drg_code", "apr_mdc_code", "apr_severity_of_illness_code"]


def reject_reason() -> F.Column:
    """Name of the first failing column, or null for a valid row."""
    reason = F.when(~is_valid_stay("length_of_stay"), F.lit("length_of_stay"))
    for name in reversed(REJECT_ORDER):
        reason = F.when(F.col(name).isNull(), F.lit(name)).otherwise(reason)
    return reason


def prepared_rows(current: DataFrame) -> DataFrame:
    """Valid current rows with every source column plus the derived columns.

    Derived: ``length_of_stay_number`` (top-coded stay as 120),
    ``in_hospital_mortality`` and the code labels at width 4 (facility, DRG,
    MDC) and 1 (severity).
    """
    valid = current.where(reject_reason().isNull())
    return valid.withColumns({
        "length_of_stay_number": top_coded_stay("length_of_stay"),
        "in_hospital_mortality": expired_flag("patient_disposition"),
        "facility_id_with_description": code_label("facility_id", "facility_name", 4),
        "apr_drg_code_with_description": code_label("apr_drg_code", "apr_drg_description", 4),
        "apr_mdc_code_with_description": code_label("apr_mdc_code", "apr_mdc_description", 4),
        "apr_severity_of_illness_code_with_description":
            code_label("apr_severity_of_illness_code", "apr_severity_of_illness_description", 1),
    })


def prepare_discharges(current: DataFrame) -> DataFrame:
    """The prepared table: one row per valid current record with derived columns."""
    return prepared_rows(current).select(*PREPARED_COLUMNS)


def prepared_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return prepared_rows(current_discharges(read_table(spark, root, "discharges")))


def prepare_discharges_job(spark: SparkSession, root: str) -> DataFrame:
    """The prepared table: one row per valid current record with derived columns.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return prepare_discharges(current_discharges(read_table(spark, root, "discharges")))


# --- quarantine -----------------------------------------------------------

QUARANTINE_INVALID_DISCHARGES_SQL = "WITH " + CURRENT_DISCHARGES_SQL + r""",
t AS (SELECT *, regexp_replace(length_of_stay, '^\s+|\s+$', '', 'g') AS los_text FROM cur),
r AS (
  SELECT row_id, discharge_year, facility_id, length_of_stay,
    CASE WHEN facility_id IS NULL THEN 'facility_id'
         WHEN apr_drg_code IS NULL THEN 'apr_drg_code'
         WHEN apr_mdc_code IS NULL THEN 'apr_mdc_code'
         WHEN apr_severity_of_illness_code IS NULL THEN 'apr_severity_of_illness_code'
         WHEN los_text IS NULL OR NOT (los_text = '120 +' OR regexp_matches(los_text, '^[0-9]+$'))
           THEN 'length_of_stay'
    END AS reason
  FROM t)
SELECT * FROM r WHERE reason IS NOT NULL"""


def split_invalid(current: DataFrame) -> DataFrame:
    """Current rows with a ``reason`` column: null for valid rows, else the first failing column."""
    return current.withColumn("reason", reject_reason())


def quarantine_discharges(current: DataFrame, out_root: str) -> dict[str, str]:
    """Write valid rows, rejected rows and rejected facility-years under ``out_root``.

    The split is written in one pass, partitioned by status, so the current
    rows are computed once: ``<out_root>/rows/status=clean`` is the clean
    table and ``status=quarantine`` the quarantine table.  The distinct
    rejected facility-years are then derived from the (small) quarantine
    table.  Returns the paths.
    """
    spark = current.sparkSession
    rows_path = f"{out_root}/rows"
    (split_invalid(current)
     .withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
     .write.mode("overwrite").partitionBy("status").parquet(rows_path))
    quarantine_path = f"{rows_path}/status=quarantine"
    years_path = f"{out_root}/rejected_facility_years"
    rejected = _read_or_empty(spark, quarantine_path, current.schema.add("reason", "string"))
    (rejected.where(F.col("facility_id").isNotNull()).select("discharge_year", "facility_id").distinct()
     .write.mode("overwrite").parquet(years_path))
    return {"clean": f"{rows_path}/status=clean", "quarantine": quarantine_path, "rejected_facility_years": years_path}


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def quarantine_invalid_discharges_job(spark: SparkSession, root: str) -> DataFrame:
    """Write valid rows, rejected rows and rejected facility-years under ``out_root``.

    Reads the tables under ``root`` and uses the default parameters.
    """
    paths = quarantine_discharges(current_discharges(read_table(spark, root, "discharges")),
                                  new_run_folder(spark, "quarantine"))
    return (_read_or_empty(spark, paths["quarantine"], _quarantine_schema(spark, root))
            .select("row_id", "discharge_year", "facility_id", "length_of_stay", "reason"))


def _quarantine_schema(spark: SparkSession, root: str):
    return read_table(spark, root, "discharges").schema.add("reason", "string")


# --- stay readings --------------------------------------------------------

LENGTH_OF_STAY_PARSING_SQL = "WITH " + CURRENT_DISCHARGES_SQL + r""",
t AS (SELECT row_id, length_of_stay, regexp_replace(length_of_stay, '^\s+|\s+$', '', 'g') AS s FROM cur)
SELECT row_id, length_of_stay,
  CASE WHEN s = '120 +' THEN 120 WHEN regexp_matches(s, '^[0-9]+$') THEN TRY_CAST(s AS INTEGER) END AS los_top_coded,
  CASE WHEN regexp_matches(s, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(s AS DOUBLE) END AS los_numeric
FROM t"""


def length_of_stay_parsing(current: DataFrame) -> DataFrame:
    """Both stay readings side by side: top-coded 120, and strict numeric."""
    return current.select(
        "row_id", "length_of_stay",
        top_coded_stay("length_of_stay").alias("los_top_coded"),
        numeric_stay("length_of_stay").alias("los_numeric"),
    )


def length_of_stay_parsing_job(spark: SparkSession, root: str) -> DataFrame:
    """Both stay readings side by side: top-coded 120, and strict numeric.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return length_of_stay_parsing(current_discharges(read_table(spark, root, "discharges")))


# --- code labels ----------------------------------------------------------

CODE_LABELS_SQL = "WITH " + CURRENT_DISCHARGES_SQL + r""",
k AS (
  SELECT 'facility' AS kind, facility_id AS code,
         right('0000' || CAST(facility_id AS VARCHAR), 4) || ' - ' || coalesce(facility_name, 'nan') AS label
    FROM cur WHERE facility_id IS NOT NULL
  UNION ALL
  SELECT 'drg', apr_drg_code,
         right('0000' || CAST(apr_drg_code AS VARCHAR), 4) || ' - ' || coalesce(apr_drg_description, 'nan')
    FROM cur WHERE apr_drg_code IS NOT NULL
  UNION ALL
  SELECT 'drg3', apr_drg_code,
         right('000' || CAST(apr_drg_code AS VARCHAR), 3) || ' - ' || coalesce(apr_drg_description, 'nan')
    FROM cur WHERE apr_drg_code IS NOT NULL
  UNION ALL
  SELECT 'mdc', apr_mdc_code,
         right('0000' || CAST(apr_mdc_code AS VARCHAR), 4) || ' - ' || coalesce(apr_mdc_description, 'nan')
    FROM cur WHERE apr_mdc_code IS NOT NULL
  UNION ALL
  SELECT 'severity', apr_severity_of_illness_code,
         right('0' || CAST(apr_severity_of_illness_code AS VARCHAR), 1) || ' - '
         || coalesce(apr_severity_of_illness_description, 'nan')
    FROM cur WHERE apr_severity_of_illness_code IS NOT NULL)
SELECT kind, code, label, count(*) AS rows FROM k GROUP BY kind, code, label"""

# kind -> (code column, description column, width)
LABEL_KINDS = {
    "facility": ("facility_id", "facility_name", 4),
    "drg": ("apr_drg_code", "apr_drg_description", 4),
    "drg3": ("apr_drg_code", "apr_drg_description", 3),
    "mdc": ("apr_mdc_code", "apr_mdc_description", 4),
    "severity": ("apr_severity_of_illness_code", "apr_severity_of_illness_description", 1),
}


def code_labels(current: DataFrame) -> DataFrame:
    """Every distinct label per kind with its row count, in one scan and one aggregate."""
    entries = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(code).cast("int").alias("code"),
                 code_label(code, desc, width).alias("label"))
        for kind, (code, desc, width) in LABEL_KINDS.items()
    ])
    return (current.select(F.explode(entries).alias("e")).select("e.*")
            .where(F.col("code").isNotNull())
            .groupBy("kind", "code", "label").agg(F.count(F.lit(1)).alias("rows")))


def code_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct label per kind with its row count, in one scan and one aggregate.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return code_labels(current_discharges(read_table(spark, root, "discharges")))


# --- audits ---------------------------------------------------------------

ROW_ID_REVISION_AUDIT_SQL = r"""
SELECT row_id, count(*) AS rows, count(DISTINCT updated_at) AS versions,
       count(*) - count(DISTINCT updated_at) AS copies,
       min(created_at) AS first_created_at, max(updated_at) AS latest_updated_at
FROM discharges GROUP BY row_id HAVING count(*) >= 2"""


def row_id_revision_audit(landed: DataFrame) -> DataFrame:
    """Records whose id arrives more than once: copies versus revisions."""
    per_version = landed.groupBy("row_id", "updated_at").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("created_at").alias("_created"))
    return (per_version.groupBy("row_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("_created").alias("first_created_at"),
        F.max("updated_at").alias("latest_updated_at"))
        .where(F.col("rows") >= 2)
        .select("row_id", "rows", "versions", (F.col("rows") - F.col("versions")).alias("copies"),
                "first_created_at", "latest_updated_at"))


def row_id_revision_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Records whose id arrives more than once: copies versus revisions.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return row_id_revision_audit(read_table(spark, root, "discharges"))


DATASET_ROW_COUNTS_SQL = "WITH " + CURRENT_DISCHARGES_SQL + r""",
landed AS (SELECT discharge_year, count(*) AS landed_rows FROM discharges GROUP BY discharge_year),
current AS (SELECT discharge_year, count(*) AS current_rows FROM cur GROUP BY discharge_year)
SELECT l.discharge_year, l.landed_rows, coalesce(c.current_rows, 0) AS current_rows
FROM landed l LEFT JOIN current c USING (discharge_year)"""


def dataset_row_counts(landed: DataFrame) -> DataFrame:
    """Rows per year as landed and as current versions.

    Copies are first collapsed into ``(row_id, updated_at, year, count)``
    by an aggregate with a map-side stage, so a record repeated many times
    costs one row per task; the newest version per id is then ranked over
    that compact table.
    """
    from pyspark.sql import Window

    versions = landed.groupBy("row_id", "updated_at", "discharge_year").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("row_id").orderBy(F.col("updated_at").desc(), F.col("discharge_year").desc())
    ranked = versions.withColumn("_v", F.row_number().over(w))
    return ranked.groupBy("discharge_year").agg(
        F.sum("_n").cast("bigint").alias("landed_rows"),
        F.count_if(F.col("_v") == 1).alias("current_rows"))


def dataset_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows per year as landed and as current versions.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return dataset_row_counts(read_table(spark, root, "discharges"))


FACILITY_LABEL_CONFLICTS_SQL = "WITH " + CURRENT_DISCHARGES_SQL + r"""
SELECT discharge_year, facility_id, count(DISTINCT facility_name) AS distinct_names,
       first(facility_name ORDER BY row_id) AS chosen_name
FROM cur WHERE facility_id IS NOT NULL
GROUP BY discharge_year, facility_id HAVING count(DISTINCT facility_name) >= 2"""


def facility_label_conflicts(current: DataFrame) -> DataFrame:
    """Facility-years with more than one name, and the name taken from the lowest row id.

    Names are first reduced per facility-year and name (with the lowest row id
    of each), so a facility holding many rows sends one row per name and task.
    """
    names = (current.where(F.col("facility_id").isNotNull())
             .groupBy("discharge_year", "facility_id", "facility_name")
             .agg(F.min("row_id").alias("_first_row")))
    return (names.groupBy("discharge_year", "facility_id").agg(
        F.count("facility_name").alias("distinct_names"),
        F.min_by("facility_name", "_first_row").alias("chosen_name"))
        .where(F.col("distinct_names") >= 2))


def facility_label_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Facility-years with more than one name, and the name taken from the lowest row id.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return facility_label_conflicts(current_discharges(read_table(spark, root, "discharges")))


def _declared_sql(dimension: str) -> str:
    values = ", ".join("'" + v.replace("'", "''") + "'" for v in BREAKDOWNS[dimension][1])
    return f"({values})"


UNDECLARED_CATEGORIES_SQL = "WITH " + PREPARED_DISCHARGES_SQL + f""",
d AS (
  SELECT 'age_group' AS dimension, age_group AS category FROM prep
    WHERE age_group IS NOT NULL AND age_group NOT IN {_declared_sql('age_group')}
  UNION ALL
  SELECT 'severity', apr_severity_of_illness_code_with_description FROM prep
    WHERE apr_severity_of_illness_code_with_description NOT IN {_declared_sql('severity')}
  UNION ALL
  SELECT 'mortality_risk', apr_risk_of_mortality FROM prep
    WHERE apr_risk_of_mortality IS NOT NULL AND apr_risk_of_mortality NOT IN {_declared_sql('mortality_risk')}
  UNION ALL
  SELECT 'gender', gender FROM prep WHERE gender IS NOT NULL AND gender NOT IN {_declared_sql('gender')}
  UNION ALL
  SELECT 'payer', source_of_payment_1 FROM prep
    WHERE source_of_payment_1 IS NOT NULL AND source_of_payment_1 NOT IN {_declared_sql('payer')})
SELECT dimension, category, count(*) AS discharges FROM d GROUP BY dimension, category"""


def breakdown_entries(prepared: DataFrame) -> F.Column:
    """An array of ``(dimension, category)`` structs, one per breakdown dimension."""
    return F.array(*[
        F.struct(F.lit(dim).alias("dimension"), F.col(col).alias("category"))
        for dim, (col, _, _) in BREAKDOWNS.items()
    ])


def undeclared_categories(prepared: DataFrame) -> DataFrame:
    """Category values that the 27 declared breakdown columns do not cover."""
    declared = F.map_from_arrays(
        F.array(*[F.lit(d) for d in BREAKDOWNS]),
        F.array(*[F.array(*[F.lit(v) for v in vals]) for _, vals, _ in BREAKDOWNS.values()]))
    exploded = prepared.select(F.explode(breakdown_entries(prepared)).alias("e")).select("e.*")
    return (exploded.where(F.col("category").isNotNull())
            .where(~F.array_contains(F.element_at(declared, F.col("dimension")), F.col("category")))
            .groupBy("dimension", "category").agg(F.count(F.lit(1)).alias("discharges")))


def undeclared_categories_job(spark: SparkSession, root: str) -> DataFrame:
    """Category values that the 27 declared breakdown columns do not cover.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return undeclared_categories(prepared_from_tables(spark, root))


UNKNOWN_FACILITY_IDS_SQL = "WITH " + CURRENT_DISCHARGES_SQL + r"""
SELECT facility_id, count(*) AS rows, min(discharge_year) AS first_year, max(discharge_year) AS last_year
FROM cur WHERE facility_id IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM facilities)
GROUP BY facility_id"""


def unknown_facility_ids(current: DataFrame, facilities: DataFrame) -> DataFrame:
    """Facility ids that the facility table does not list.

    Rows are aggregated per facility first, so the anti join sees one row per
    facility id; the facility table is a fixed dimension of a few hundred rows.
    """
    per_facility = (current.where(F.col("facility_id").isNotNull()).groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("discharge_year").alias("first_year"),
        F.max("discharge_year").alias("last_year")))
    return per_facility.join(facilities.select("facility_id"), "facility_id", "left_anti")


def unknown_facility_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Facility ids that the facility table does not list.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return unknown_facility_ids(current_discharges(read_table(spark, root, "discharges")),
                                read_table(spark, root, "facilities"))


FACILITY_NAME_HISTORY_SQL = "WITH " + CURRENT_DISCHARGES_SQL + r""",
n AS (SELECT facility_id, facility_name, min(discharge_year) AS first_year, max(discharge_year) AS last_year,
             count(*) AS rows
      FROM cur WHERE facility_id IS NOT NULL AND facility_name IS NOT NULL GROUP BY facility_id, facility_name)
SELECT n.facility_id, n.facility_name, n.first_year, n.last_year, n.rows,
       coalesce(n.facility_name = f.facility_name, false) AS is_current_name,
       coalesce(n.facility_name = f.former_facility_name, false) AS is_former_name
FROM n LEFT JOIN facilities f USING (facility_id)"""


def facility_name_history(current: DataFrame, facilities: DataFrame) -> DataFrame:
    """Every name a facility id carries in the discharges, with its years, against the facility table.

    ``is_current_name`` and ``is_former_name`` compare the exact text with
    the facility table's current and former names; names matching neither
    are case or spacing variants, or renames the table does not record.
    Rows are reduced per facility and name before the (fixed, small)
    facility table is joined.
    """
    names = (current.where(F.col("facility_id").isNotNull() & F.col("facility_name").isNotNull())
             .groupBy("facility_id", "facility_name").agg(
                 F.min("discharge_year").alias("first_year"), F.max("discharge_year").alias("last_year"),
                 F.count(F.lit(1)).alias("rows")))
    ref = facilities.select("facility_id", F.col("facility_name").alias("_current"),
                            F.col("former_facility_name").alias("_former"))
    return names.join(ref, "facility_id", "left").select(
        "facility_id", "facility_name", "first_year", "last_year", "rows",
        F.coalesce(F.col("facility_name") == F.col("_current"), F.lit(False)).alias("is_current_name"),
        F.coalesce(F.col("facility_name") == F.col("_former"), F.lit(False)).alias("is_former_name"))


def facility_name_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every name a facility id carries in the discharges, with its years, against the facility table.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return facility_name_history(current_discharges(read_table(spark, root, "discharges")),
                                 read_table(spark, root, "facilities"))



FACILITY_RENAME_YEARS_SQL = "WITH " + CURRENT_DISCHARGES_SQL + r""",
f AS (SELECT facility_id, facility_name, former_facility_name, renamed_in_year FROM facilities
      WHERE renamed_in_year IS NOT NULL),
y AS (SELECT f.facility_id,
             max(c.discharge_year) FILTER (WHERE c.facility_name = f.former_facility_name) AS last_year_former_name,
             min(c.discharge_year) FILTER (WHERE c.facility_name = f.facility_name) AS first_year_current_name
      FROM f JOIN cur c USING (facility_id) GROUP BY f.facility_id)
SELECT f.facility_id, f.former_facility_name, f.facility_name, f.renamed_in_year, y.last_year_former_name,
       y.first_year_current_name,
       coalesce(y.first_year_current_name = f.renamed_in_year
                AND (y.last_year_former_name IS NULL OR y.last_year_former_name < f.renamed_in_year), false)
         AS consistent
FROM f LEFT JOIN y USING (facility_id)"""


def facility_rename_years(current: DataFrame, facilities: DataFrame) -> DataFrame:
    """For each facility the table marks as renamed, when the discharges switch names.

    ``last_year_former_name`` and ``first_year_current_name`` are the last
    discharge year under the former name and the first under the current
    name (exact text).  ``consistent`` is true when the current name first
    appears in the recorded rename year and the former name is not used from
    that year on.  Rows are reduced per facility and name before the small
    facility table is joined.
    """
    renamed = facilities.where(F.col("renamed_in_year").isNotNull()).select(
        "facility_id", "facility_name", "former_facility_name", "renamed_in_year")
    per_name = (current.where(F.col("facility_id").isNotNull() & F.col("facility_name").isNotNull())
                .groupBy("facility_id", F.col("facility_name").alias("_name"))
                .agg(F.min("discharge_year").alias("_first"), F.max("discharge_year").alias("_last")))
    years = (per_name.join(renamed, "facility_id")
             .groupBy("facility_id").agg(
                 F.max(F.when(F.col("_name") == F.col("former_facility_name"), F.col("_last")))
                 .alias("last_year_former_name"),
                 F.min(F.when(F.col("_name") == F.col("facility_name"), F.col("_first")))
                 .alias("first_year_current_name")))
    out = renamed.join(years, "facility_id", "left")
    consistent = ((F.col("first_year_current_name") == F.col("renamed_in_year"))
                  & (F.col("last_year_former_name").isNull()
                     | (F.col("last_year_former_name") < F.col("renamed_in_year"))))
    return out.select("facility_id", "former_facility_name", "facility_name", "renamed_in_year",
                      "last_year_former_name", "first_year_current_name",
                      F.coalesce(consistent, F.lit(False)).alias("consistent"))


def facility_rename_years_job(spark: SparkSession, root: str) -> DataFrame:
    """For each facility the table marks as renamed, when the discharges switch names.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return facility_rename_years(current_discharges(read_table(spark, root, "discharges")),
                                 read_table(spark, root, "facilities"))
