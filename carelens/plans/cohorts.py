"""Procedure cohorts: one procedure (kidney transplant by default) followed by facility, year and group.

Every analysis here filters the current rows to the cohort first.  The
cohort is small relative to the table, so after the one shuffle that picks
current versions everything else is aggregates over compacted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions import expired_flag, numeric_stay, safe_ratio, top_coded_stay
from carelens.operators.current import current_rows_where
from carelens.operators.stats import box_stats, gaussian_kde, weighted_mean
from carelens.plans.preparation import CURRENT_DISCHARGES_SQL
from carelens.schemas import WEEKDAYS
from carelens.sources.tables import read_table

KIDNEY_TRANSPLANT = 105


def cohort(current: DataFrame, procedure: int = KIDNEY_TRANSPLANT, year: int | None = None) -> DataFrame:
    """Current rows of one CCS procedure, optionally of one year."""
    cond = F.col("ccs_procedure_code") == procedure
    if year is not None:
        cond = cond & (F.col("discharge_year") == year)
    return current.where(cond)


def _current(spark: SparkSession, root: str, procedure: int = KIDNEY_TRANSPLANT) -> DataFrame:
    """Current rows of the procedure's records only; the analyses apply their own cohort filters."""
    return current_rows_where(read_table(spark, root, "discharges"), F.col("ccs_procedure_code") == procedure)


# Trimmed stay text of the cohort rows, shared by the SQL statements below.
def _cohort_sql(where: str) -> str:
    return "WITH " + CURRENT_DISCHARGES_SQL + rf""",
c AS (
  SELECT *, regexp_replace(length_of_stay, '^\s+|\s+$', '', 'g') AS los_text FROM cur WHERE {where}),
s AS (
  SELECT *,
    CASE WHEN los_text = '120 +' THEN 120 WHEN regexp_matches(los_text, '^[0-9]+$') THEN TRY_CAST(los_text AS INTEGER)
    END AS los_top,
    CASE WHEN regexp_matches(los_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(los_text AS DOUBLE)
    END AS los_num
  FROM c)"""


# --- cohort summary -------------------------------------------------------------

PROCEDURE_COHORT_SUMMARY_SQL = _cohort_sql("ccs_procedure_code = 105 AND discharge_year = 2014") + r""",
k AS (
  SELECT *, CASE WHEN facility_id IS NOT NULL AND facility_name IS NOT NULL
    THEN right('000' || CAST(facility_id AS VARCHAR), 4) || ' - ' || facility_name END AS facility_label
  FROM s WHERE los_top IS NOT NULL)
SELECT 'facility' AS grouping, facility_label, NULL::VARCHAR AS age_group, NULL::VARCHAR AS patient_disposition,
       NULL::VARCHAR AS facility_name, count(*) AS cases, avg(los_top) AS mean_length_of_stay
FROM k WHERE facility_label IS NOT NULL GROUP BY facility_label
UNION ALL
SELECT 'age_group', NULL, age_group, NULL, NULL, count(*), avg(los_top)
FROM k WHERE age_group IS NOT NULL GROUP BY age_group
UNION ALL
SELECT 'disposition', NULL, NULL, patient_disposition, NULL, count(*), NULL
FROM k WHERE patient_disposition IS NOT NULL GROUP BY patient_disposition
UNION ALL
SELECT 'disposition_facility', NULL, NULL, patient_disposition, facility_name, count(*), NULL
FROM k WHERE patient_disposition IS NOT NULL AND facility_name IS NOT NULL GROUP BY patient_disposition, facility_name"""


def procedure_cohort_summary(current: DataFrame, procedure: int = KIDNEY_TRANSPLANT, year: int = 2014) -> DataFrame:
    """Cases and mean stay by facility and by age group; cases by disposition and disposition x facility.

    The four groupings are one ``GROUPING SETS`` aggregate over the cohort,
    so the rows are scanned once.  Only rows with a readable stay count.
    """
    rows = (cohort(current, procedure, year)
            .withColumn("_los", top_coded_stay())
            .where(F.col("_los").isNotNull())
            .withColumn("facility_label", F.when(
                F.col("facility_id").isNotNull() & F.col("facility_name").isNotNull(),
                F.concat(F.right(F.concat(F.lit("000"), F.col("facility_id").cast("string")), F.lit(4)),
                         F.lit(" - "), F.col("facility_name")))))
    keys = ["facility_label", "age_group", "patient_disposition", "facility_name"]
    sets = [["facility_label"], ["age_group"], ["patient_disposition"], ["patient_disposition", "facility_name"]]
    g = rows.groupingSets(sets, *keys).agg(
        F.count(F.lit(1)).alias("cases"), F.avg("_los").alias("_mean"), F.grouping_id().alias("_gid"))
    names = {7: "facility", 11: "age_group", 13: "disposition", 12: "disposition_facility"}
    grouping = F.lit(None).cast("string")
    for gid, nm in names.items():
        grouping = F.when(F.col("_gid") == gid, F.lit(nm)).otherwise(grouping)
    g = g.withColumn("grouping", grouping)
    present = (
        ((F.col("grouping") == "facility") & F.col("facility_label").isNotNull())
        | ((F.col("grouping") == "age_group") & F.col("age_group").isNotNull())
        | ((F.col("grouping") == "disposition") & F.col("patient_disposition").isNotNull())
        | ((F.col("grouping") == "disposition_facility") & F.col("patient_disposition").isNotNull()
           & F.col("facility_name").isNotNull()))
    return g.where(present).select(
        "grouping", *keys, "cases",
        F.when(F.col("grouping").isin("facility", "age_group"), F.col("_mean")).alias("mean_length_of_stay"))


def procedure_cohort_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Cases and mean stay by facility and by age group; cases by disposition and disposition x facility.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return procedure_cohort_summary(_current(spark, root))


# --- across years ---------------------------------------------------------------

PROCEDURE_TREND_SQL = _cohort_sql("ccs_procedure_code = 105") + r"""
SELECT 'year' AS grouping, discharge_year, NULL::VARCHAR AS facility_name, count(length_of_stay) AS cases,
       NULL::DOUBLE AS mean_length_of_stay
FROM s GROUP BY discharge_year
UNION ALL
SELECT 'facility', NULL, facility_name, NULL, avg(los_num) FROM s WHERE facility_name IS NOT NULL GROUP BY facility_name"""


def procedure_trend(current: DataFrame, procedure: int = KIDNEY_TRANSPLANT) -> DataFrame:
    """Cases per year (raw stays counted before parsing) and mean numeric stay per facility name."""
    rows = cohort(current, procedure).withColumn("_num", numeric_stay())
    g = rows.groupingSets([["discharge_year"], ["facility_name"]], "discharge_year", "facility_name").agg(
        F.count("length_of_stay").alias("_cases"), F.avg("_num").alias("_mean"), F.grouping_id().alias("_gid"))
    is_year = F.col("_gid") == 1
    return (g.where(is_year | F.col("facility_name").isNotNull()).select(
        F.when(is_year, F.lit("year")).otherwise(F.lit("facility")).alias("grouping"),
        "discharge_year", "facility_name",
        F.when(is_year, F.col("_cases")).alias("cases"),
        F.when(~is_year, F.col("_mean")).alias("mean_length_of_stay")))


def procedure_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Cases per year (raw stays counted before parsing) and mean numeric stay per facility name.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return procedure_trend(_current(spark, root))


# --- facility x year with margins -----------------------------------------------------

FACILITY_YEAR_LOS_MARGINS_SQL = _cohort_sql("ccs_procedure_code = 105 AND facility_name IS NOT NULL") + r""",
cube_rows AS (
  SELECT CASE WHEN GROUPING(facility_name) = 1 THEN 'All' ELSE facility_name END AS facility_name,
         CASE WHEN GROUPING(discharge_year) = 1 THEN 'All' ELSE CAST(discharge_year AS VARCHAR) END AS discharge_year,
         count(*) AS cases, avg(los_num) AS mean_length_of_stay,
         quantile_cont(los_num, 0.5) AS median_length_of_stay
  FROM s GROUP BY CUBE (facility_name, discharge_year)),
f AS (SELECT DISTINCT facility_name FROM s UNION ALL SELECT 'All'),
y AS (SELECT DISTINCT CAST(discharge_year AS VARCHAR) AS discharge_year FROM s UNION ALL SELECT 'All')
SELECT f.facility_name, y.discharge_year, coalesce(c.cases, 0) AS cases, c.mean_length_of_stay,
       c.median_length_of_stay
FROM f CROSS JOIN y LEFT JOIN cube_rows c ON c.facility_name = f.facility_name AND c.discharge_year = y.discharge_year"""

ALL = "All"


def facility_year_los_margins(current: DataFrame, procedure: int = KIDNEY_TRANSPLANT) -> DataFrame:
    """Facility x year cases, mean and median stay with ``All`` margins recomputed from rows.

    Rows are compacted to (facility, year, stay, count) and a ``cube`` over
    that gives every cell and margin from the rows themselves.  The full grid
    (empty cells as 0 cases) is built by giving each facility the list of
    cohort years, which is bounded by the number of years, instead of a cross
    join.
    """
    rows = cohort(current, procedure).where(F.col("facility_name").isNotNull()).withColumn("_los", numeric_stay())
    compact = rows.groupBy("facility_name", "discharge_year", "_los").agg(F.count(F.lit(1)).alias("_n"))
    cube = compact.cube("facility_name", "discharge_year").agg(
        F.sum("_n").cast("bigint").alias("cases"),
        weighted_mean("_los", "_n").alias("mean_length_of_stay"),
        F.percentile(F.col("_los"), F.lit(0.5), F.col("_n")).alias("median_length_of_stay"),
        F.grouping("facility_name").alias("_gf"), F.grouping("discharge_year").alias("_gy"))
    cells = cube.select(
        F.when(F.col("_gf") == 1, F.lit(ALL)).otherwise(F.col("facility_name")).alias("facility_name"),
        F.when(F.col("_gy") == 1, F.lit(ALL)).otherwise(F.col("discharge_year").cast("string")).alias("discharge_year"),
        "cases", "mean_length_of_stay", "median_length_of_stay", "_gf", "_gy")
    years = sorted(r[0] for r in cells.where((F.col("_gf") == 1) & (F.col("_gy") == 0))
                   .select("discharge_year").collect())
    year_list = F.array(*[F.lit(y) for y in years + [ALL]])
    grid = (cells.where(F.col("_gy") == 1).select("facility_name")
            .withColumn("discharge_year", F.explode(year_list)))
    return (grid.join(cells.drop("_gf", "_gy"), ["facility_name", "discharge_year"], "left")
            .select("facility_name", "discharge_year", F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"),
                    "mean_length_of_stay", "median_length_of_stay"))


def facility_year_los_margins_job(spark: SparkSession, root: str) -> DataFrame:
    """Facility x year cases, mean and median stay with ``All`` margins recomputed from rows.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return facility_year_los_margins(_current(spark, root))


# --- box plots and density -------------------------------------------------------------

TRANSPLANT_LOS_BOX_STATS_SQL = _cohort_sql("ccs_procedure_code = 105") + r""",
v AS (
  SELECT 'all' AS variant, discharge_year, los_num AS x FROM s WHERE los_num IS NOT NULL
  UNION ALL SELECT 'le20', discharge_year, los_num FROM s WHERE los_num IS NOT NULL AND los_num <= 20),
q AS (
  SELECT variant, discharge_year, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3 FROM v GROUP BY variant, discharge_year),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT b.variant, b.discharge_year, b.n, b.q1, b.median, b.q3,
       min(v.x) FILTER (WHERE v.x >= b.lo) AS lower_whisker, max(v.x) FILTER (WHERE v.x <= b.hi) AS upper_whisker,
       count(*) FILTER (WHERE v.x < b.lo OR v.x > b.hi) AS outliers
FROM b JOIN v USING (variant, discharge_year)
GROUP BY b.variant, b.discharge_year, b.n, b.q1, b.median, b.q3"""


def transplant_los_box_stats(current: DataFrame, procedure: int = KIDNEY_TRANSPLANT, short_stay: int = 20) -> DataFrame:
    """Box-plot statistics of numeric stay per year, over all stays and over stays of at most 20 days."""
    rows = cohort(current, procedure).withColumn("_los", numeric_stay()).where(F.col("_los").isNotNull())
    variants = F.when(F.col("_los") <= short_stay, F.array(F.lit("all"), F.lit("le20"))).otherwise(
        F.array(F.lit("all")))
    tagged = rows.select("discharge_year", "_los", F.explode(variants).alias("variant"))
    return box_stats(tagged, ["variant", "discharge_year"], "_los")


def transplant_los_box_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of numeric stay per year, over all stays and over stays of at most 20 days.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return transplant_los_box_stats(_current(spark, root))


LOS_DENSITY_PROFILE_SQL = _cohort_sql(
    "ccs_procedure_code = 105 AND discharge_year = 2014 AND age_group IS NOT NULL AND gender IS NOT NULL") + r""",
v AS (SELECT age_group, gender, CAST(los_top AS DOUBLE) AS x FROM s WHERE los_top IS NOT NULL),
st AS (
  SELECT age_group, gender, count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx
  FROM v GROUP BY age_group, gender HAVING count(*) >= 2 AND stddev_samp(x) > 0),
bw AS (SELECT *, sd * pow(n, -0.2) AS h FROM st),
grid AS (
  SELECT age_group, gender, n, h, i AS grid_index, (mn - 2 * h) + i * ((mx + 2 * h) - (mn - 2 * h)) / 99 AS x
  FROM bw, range(100) t(i))
SELECT g.age_group, g.gender, CAST(g.grid_index AS INTEGER) AS grid_index, g.x,
       sum(exp(-((g.x - v.x) / g.h) * ((g.x - v.x) / g.h) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density,
       g.h AS bandwidth
FROM grid g JOIN v USING (age_group, gender)
GROUP BY g.age_group, g.gender, g.grid_index, g.x, g.n, g.h"""


def los_density_profile(current: DataFrame, procedure: int = KIDNEY_TRANSPLANT, year: int = 2014) -> DataFrame:
    """Gaussian kernel density of stay on a 100-point grid per age group and gender."""
    rows = (cohort(current, procedure, year)
            .where(F.col("age_group").isNotNull() & F.col("gender").isNotNull())
            .withColumn("_los", top_coded_stay()))
    return gaussian_kde(rows, ["age_group", "gender"], "_los", 100)


def los_density_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of stay on a 100-point grid per age group and gender.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return los_density_profile(_current(spark, root))


LOS_DENSITY_BY_FACILITY_AND_YEAR_SQL = _cohort_sql("ccs_procedure_code = 105") + r""",
v AS (
  SELECT 'facility' AS profile, facility_id AS group_id, CAST(los_top AS DOUBLE) AS x FROM s WHERE discharge_year = 2014
  UNION ALL SELECT 'facility_le40', facility_id, CAST(los_top AS DOUBLE) FROM s WHERE discharge_year = 2014 AND los_top <= 40
  UNION ALL SELECT 'year_le20', discharge_year, CAST(los_top AS DOUBLE) FROM s WHERE los_top <= 20),
st AS (
  SELECT profile, group_id, count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx
  FROM v WHERE x IS NOT NULL AND group_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(x) > 0),
bw AS (SELECT *, sd * pow(n, -0.2) AS h FROM st),
grid AS (
  SELECT profile, group_id, n, h, i AS grid_index, (mn - 2 * h) + i * ((mx + 2 * h) - (mn - 2 * h)) / 99 AS x
  FROM bw, range(100) t(i))
SELECT g.profile, g.group_id, CAST(g.grid_index AS INTEGER) AS grid_index, g.x,
       sum(exp(-((g.x - v.x) / g.h) * ((g.x - v.x) / g.h) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density,
       g.h AS bandwidth
FROM grid g JOIN v USING (profile, group_id)
WHERE v.x IS NOT NULL GROUP BY g.profile, g.group_id, g.grid_index, g.x, g.n, g.h"""


def los_density_by_facility_and_year(current: DataFrame, procedure: int = KIDNEY_TRANSPLANT, year: int = 2014) -> DataFrame:
    """Gaussian kernel density of stay for one procedure, per facility of a year and per year.

    ``profile`` tells the curves apart: ``facility``, ``facility_le40`` (stays of
    at most 40 days) and ``year_le20`` (all years, at most 20 days).
    """
    los, in_year = F.col("_los"), F.col("discharge_year") == year
    curves = F.array(
        F.when(in_year, F.struct(F.lit("facility").alias("profile"), F.col("facility_id").alias("group_id"))),
        F.when(in_year & (los <= 40), F.struct(F.lit("facility_le40").alias("profile"), F.col("facility_id").alias("group_id"))),
        F.when(los <= 20, F.struct(F.lit("year_le20").alias("profile"), F.col("discharge_year").alias("group_id"))))
    rows = cohort(current, procedure).withColumn("_los", top_coded_stay()).where(los.isNotNull())
    tagged = rows.select("_los", F.explode(curves).alias("_c")).select("_los", "_c.*").where(F.col("group_id").isNotNull())
    return gaussian_kde(tagged, ["profile", "group_id"], "_los", 100)


def los_density_by_facility_and_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Densities of kidney transplant stays per facility of 2014 and per year."""
    return los_density_by_facility_and_year(_current(spark, root))


ADMIT_WEEKDAY_COUNTS_SQL = "WITH " + CURRENT_DISCHARGES_SQL + r""",
d(admit_day_of_week, day_order) AS (VALUES ('SUN', 1), ('MON', 2), ('TUE', 3), ('WED', 4), ('THU', 5), ('FRI', 6),
                                           ('SAT', 7)),
c AS (SELECT admit_day_of_week, count(*) AS n FROM cur WHERE ccs_procedure_code = 105 AND discharge_year = 2014
      GROUP BY admit_day_of_week)
SELECT d.admit_day_of_week, d.day_order, coalesce(c.n, 0) AS admissions
FROM d LEFT JOIN c USING (admit_day_of_week)"""


def admit_weekday_counts(current: DataFrame, procedure: int = KIDNEY_TRANSPLANT, year: int = 2014) -> DataFrame:
    """Admissions per weekday, Sunday first, with absent days as 0.

    One conditional aggregate gives a single row with a count per day, which
    is then unfolded into the seven ordered rows.
    """
    counts = cohort(current, procedure, year).agg(
        *[F.count_if(F.col("admit_day_of_week") == d).alias(d) for d in WEEKDAYS])
    days = F.array(*[F.struct(F.lit(d).alias("admit_day_of_week"), F.lit(i + 1).alias("day_order"),
                              F.col(d).alias("admissions")) for i, d in enumerate(WEEKDAYS)])
    return counts.select(F.explode(days).alias("d")).select("d.*")


def admit_weekday_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Admissions per weekday, Sunday first, with absent days as 0.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return admit_weekday_counts(_current(spark, root))


MASKED_OUTLIER_STAYS_SQL = _cohort_sql("ccs_procedure_code = 105 AND discharge_year = 2014") + r"""
SELECT CASE WHEN los_top <= 40 THEN row_id END AS row_id, CASE WHEN los_top <= 40 THEN facility_id END AS facility_id,
       CASE WHEN los_top <= 40 THEN facility_name END AS facility_name,
       CASE WHEN los_top <= 40 THEN age_group END AS age_group, CASE WHEN los_top <= 40 THEN gender END AS gender,
       CASE WHEN los_top <= 40 THEN los_top END AS length_of_stay
FROM s"""


def masked_outlier_stays(current: DataFrame, procedure: int = KIDNEY_TRANSPLANT, year: int = 2014,
                         limit: int = 40) -> DataFrame:
    """Every cohort row kept; rows with a stay above ``limit`` (or no stay) have all columns blanked."""
    rows = cohort(current, procedure, year).withColumn("length_of_stay", top_coded_stay())
    keep = F.coalesce(F.col("length_of_stay") <= limit, F.lit(False))
    cols = ["row_id", "facility_id", "facility_name", "age_group", "gender", "length_of_stay"]
    return rows.select(*[F.when(keep, F.col(c)).alias(c) for c in cols])


def masked_outlier_stays_job(spark: SparkSession, root: str) -> DataFrame:
    """Every cohort row kept; rows with a stay above ``limit`` (or no stay) have all columns blanked.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return masked_outlier_stays(_current(spark, root))


TRANSPLANT_CENTER_OUTCOMES_SQL = _cohort_sql("ccs_procedure_code = 105 AND facility_id IS NOT NULL") + r"""
SELECT facility_id, discharge_year, count(*) AS cases,
       count(*) FILTER (WHERE patient_disposition = 'Expired') AS deaths,
       count(*) FILTER (WHERE patient_disposition = 'Expired') / count(*) AS rate,
       avg(los_top) AS mean_length_of_stay, quantile_cont(los_top, 0.5) AS median_length_of_stay
FROM s GROUP BY facility_id, discharge_year"""


def transplant_center_outcomes(current: DataFrame, procedure: int = KIDNEY_TRANSPLANT) -> DataFrame:
    """Cases, deaths, death rate, mean and median stay per facility and year for one procedure."""
    rows = (cohort(current, procedure).where(F.col("facility_id").isNotNull())
            .select("facility_id", "discharge_year", top_coded_stay().alias("_los"), expired_flag().alias("_dead")))
    compact = rows.groupBy("facility_id", "discharge_year", "_los", "_dead").agg(F.count(F.lit(1)).alias("_n"))
    g = compact.groupBy("facility_id", "discharge_year").agg(
        F.sum("_n").cast("bigint").alias("cases"),
        F.sum(F.when(F.col("_dead"), F.col("_n")).otherwise(0)).cast("bigint").alias("deaths"),
        weighted_mean("_los", "_n").alias("mean_length_of_stay"),
        F.percentile(F.col("_los"), F.lit(0.5), F.col("_n")).alias("median_length_of_stay"))
    return g.select("facility_id", "discharge_year", "cases", "deaths", safe_ratio("deaths", "cases").alias("rate"),
                    "mean_length_of_stay", "median_length_of_stay")


def transplant_center_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    """Cases, deaths, death rate, mean and median stay per facility and year for one procedure.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return transplant_center_outcomes(_current(spark, root))
