"""Volume, mortality and length-of-stay analyses over the discharge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions import code_label, expired_flag, is_valid_stay, safe_ratio, top_coded_stay
from carelens.operators.current import current_discharges, current_rows_where
from carelens.operators.ranking import rank_few
from carelens.operators.stats import exact_percentiles, value_counts
from carelens.plans.preparation import (
    CURRENT_DISCHARGES_SQL,
    PREPARED_DISCHARGES_SQL,
    breakdown_entries,
    prepared_from_tables,
)
from carelens.schemas import BREAKDOWNS
from carelens.sources.tables import read_table


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_discharges(read_table(spark, root, "discharges"))


# --- per facility ------------------------------------------------------------

FACILITY_MORTALITY_SQL = "WITH " + CURRENT_DISCHARGES_SQL + r""",
g AS (
  SELECT facility_name, count(*) AS discharge_count,
         count(*) FILTER (WHERE patient_disposition = 'Expired') AS expired_count
  FROM cur WHERE discharge_year = 2014 AND facility_name IS NOT NULL GROUP BY facility_name)
SELECT facility_name, discharge_count, expired_count,
       expired_count / discharge_count AS expired_rate_per_discharge,
       CAST(row_number() OVER (ORDER BY expired_count / discharge_count DESC, facility_name) AS INTEGER) AS rate_rank
FROM g WHERE expired_count > 0"""


def facility_mortality(current: DataFrame, year: int = 2014, min_discharges: int | None = None,
                       top: int | None = None) -> DataFrame:
    """Crude mortality per facility name for one year, every name with a death, ranked by rate.

    One aggregate with ``count_if`` replaces a second pass and a join for the
    deaths.  The usual short lists are ``top=25`` (highest rates) and
    ``min_discharges=1000`` (large facilities only); ranks are computed over
    every name with a death either way.
    """
    g = (current.where((F.col("discharge_year") == year) & F.col("facility_name").isNotNull())
         .groupBy("facility_name").agg(
             F.count(F.lit(1)).alias("discharge_count"),
             F.count_if(expired_flag()).alias("expired_count"))
         .where(F.col("expired_count") > 0)
         .withColumn("expired_rate_per_discharge", safe_ratio("expired_count", "discharge_count")))
    ranked = rank_few(g, [F.col("expired_rate_per_discharge").desc(), F.col("facility_name").asc()], "rate_rank")
    if min_discharges is not None:
        ranked = ranked.where(F.col("discharge_count") >= min_discharges)
    if top is not None:
        ranked = ranked.where(F.col("rate_rank") <= top)
    return ranked


def facility_mortality_job(spark: SparkSession, root: str) -> DataFrame:
    """Crude mortality per facility name for one year, every name with a death, ranked by rate.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return facility_mortality(_current(spark, root)).select(
        "facility_name", "discharge_count", "expired_count", "expired_rate_per_discharge", "rate_rank")


# --- one hospital, per DRG -----------------------------------------------------

# The hospital examined when none is named: the name with the most landed
# rows in the year (ties by name).
BUSIEST_FACILITY_SQL = r"""(SELECT facility_name FROM discharges WHERE discharge_year = 2014
   AND facility_name IS NOT NULL GROUP BY facility_name ORDER BY count(*) DESC, facility_name LIMIT 1)"""

DRG_MORTALITY_SQL = "WITH " + CURRENT_DISCHARGES_SQL + r""",
h AS (
  SELECT *, regexp_replace(length_of_stay, '^\s+|\s+$', '', 'g') AS los_text FROM cur
  WHERE discharge_year = 2014 AND facility_name = """ + BUSIEST_FACILITY_SQL + r"""
    AND apr_drg_code IS NOT NULL),
v AS (
  SELECT right('00' || CAST(apr_drg_code AS VARCHAR), 3) || ' - ' || coalesce(apr_drg_description, 'nan')
           AS apr_drg_with_code,
         CASE WHEN los_text = '120 +' THEN 120 ELSE TRY_CAST(los_text AS INTEGER) END AS los,
         patient_disposition
  FROM h WHERE los_text = '120 +' OR regexp_matches(los_text, '^[0-9]+$')),
g AS (
  SELECT apr_drg_with_code, count(*) AS discharges, CAST(sum(los) AS BIGINT) AS total_days,
         count(*) FILTER (WHERE patient_disposition = 'Expired') AS number_of_in_hospital_deaths
  FROM v GROUP BY apr_drg_with_code)
SELECT apr_drg_with_code, discharges, total_days, total_days / discharges AS mean_length_of_stay,
       number_of_in_hospital_deaths,
       number_of_in_hospital_deaths / discharges AS number_hospital_deaths_per_discharge,
       CASE WHEN total_days = 0 THEN NULL ELSE number_of_in_hospital_deaths / total_days END
         AS number_hospital_deaths_per_patient_days,
       CAST(row_number() OVER (ORDER BY number_of_in_hospital_deaths / discharges DESC, apr_drg_with_code)
         AS INTEGER) AS rate_rank
FROM g WHERE number_of_in_hospital_deaths >= 1 AND discharges >= 10"""


def drg_mortality(current: DataFrame, facility_name: str, year: int = 2014, min_discharges: int = 10,
                  include_zero: bool = False) -> DataFrame:
    """Deaths, stay days and death rates per DRG (width-3 label) for one hospital and year."""
    rows = (current.where((F.col("discharge_year") == year) & (F.col("facility_name") == facility_name)
                          & F.col("apr_drg_code").isNotNull() & is_valid_stay())
            .select(code_label("apr_drg_code", "apr_drg_description", 3).alias("apr_drg_with_code"),
                    top_coded_stay().alias("_los"), expired_flag().alias("_dead")))
    g = rows.groupBy("apr_drg_with_code").agg(
        F.count(F.lit(1)).alias("discharges"),
        F.sum("_los").cast("bigint").alias("total_days"),
        F.count_if("_dead").alias("number_of_in_hospital_deaths"))
    keep = F.col("discharges") >= min_discharges
    if not include_zero:
        keep = keep & (F.col("number_of_in_hospital_deaths") >= 1)
    g = g.where(keep).withColumns({
        "mean_length_of_stay": safe_ratio("total_days", "discharges"),
        "number_hospital_deaths_per_discharge": safe_ratio("number_of_in_hospital_deaths", "discharges"),
        "number_hospital_deaths_per_patient_days": safe_ratio("number_of_in_hospital_deaths", "total_days"),
    })
    return rank_few(g, [F.col("number_hospital_deaths_per_discharge").desc(), F.col("apr_drg_with_code").asc()],
                     "rate_rank")


def busiest_facility_name(landed: DataFrame, year: int = 2014) -> str | None:
    """The facility name with the most landed rows in ``year`` (ties by name).

    One scan with a partial aggregate; picking current versions is not
    needed to choose which hospital to look at.
    """
    top = (landed.where((F.col("discharge_year") == year) & F.col("facility_name").isNotNull())
           .groupBy("facility_name").count()
           .orderBy(F.col("count").desc(), F.col("facility_name")).first())
    return top["facility_name"] if top else None


def drg_mortality_job(spark: SparkSession, root: str, facility_name: str | None = None, year: int = 2014) -> DataFrame:
    """Deaths, stay days and death rates per DRG (width-3 label) for one hospital and year.

    Reads the tables under ``root`` and uses the default parameters.
    """
    landed = read_table(spark, root, "discharges")
    name = facility_name or busiest_facility_name(landed, year)
    # Only the hospital's records are shuffled to pick current versions.
    current = current_rows_where(landed, (F.col("facility_name") == name) & (F.col("discharge_year") == year))
    return drg_mortality(current, name, year).select(
        "apr_drg_with_code", "discharges", "total_days", "mean_length_of_stay", "number_of_in_hospital_deaths",
        "number_hospital_deaths_per_discharge", "number_hospital_deaths_per_patient_days", "rate_rank")


# --- simple volume counts --------------------------------------------------------

FACILITY_DISCHARGE_COUNTS_SQL = "WITH " + CURRENT_DISCHARGES_SQL + r"""
SELECT facility_id, count(*) AS discharges,
       CAST(row_number() OVER (ORDER BY count(*) DESC, facility_id ASC NULLS LAST) AS INTEGER) AS volume_rank
FROM cur WHERE discharge_year = 2014 GROUP BY facility_id"""


def facility_discharge_counts(current: DataFrame, year: int = 2014) -> DataFrame:
    """Discharges per facility id (the null id is its own group), largest first."""
    g = current.where(F.col("discharge_year") == year).groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("discharges"))
    return rank_few(g, [F.col("discharges").desc(), F.col("facility_id").asc_nulls_last()], "volume_rank")


def facility_discharge_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Discharges per facility id (the null id is its own group), largest first.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return facility_discharge_counts(_current(spark, root)).select("facility_id", "discharges", "volume_rank")


DISPOSITION_COUNTS_SQL = "WITH " + CURRENT_DISCHARGES_SQL + r"""
SELECT patient_disposition, count(*) AS discharges FROM cur WHERE discharge_year = 2014 GROUP BY patient_disposition"""


def disposition_counts(current: DataFrame, year: int = 2014) -> DataFrame:
    """Discharges per disposition, the null disposition included."""
    return current.where(F.col("discharge_year") == year).groupBy("patient_disposition").agg(
        F.count(F.lit(1)).alias("discharges"))


def disposition_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Discharges per disposition, the null disposition included.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return disposition_counts(_current(spark, root))


# --- statewide, per year and DRG ---------------------------------------------------

STATEWIDE_DRG_MORTALITY_SQL = "WITH " + PREPARED_DISCHARGES_SQL + r""",
g AS (
  SELECT discharge_year, apr_drg_code_with_description, count(*) AS discharges,
         count(*) FILTER (WHERE in_hospital_mortality) AS deaths,
         CAST(sum(length_of_stay_number) AS BIGINT) AS total_days
  FROM prep GROUP BY discharge_year, apr_drg_code_with_description)
SELECT discharge_year, apr_drg_code_with_description, discharges, deaths, deaths / discharges AS mortality_rate,
       total_days, total_days / discharges AS mean_length_of_stay,
       CASE WHEN total_days = 0 THEN NULL ELSE deaths / total_days END AS deaths_per_patient_day
FROM g"""


def statewide_drg_mortality(prepared: DataFrame) -> DataFrame:
    """Volume, deaths, rate and mean stay per year and DRG, zero-death groups kept."""
    g = prepared.groupBy("discharge_year", "apr_drg_code_with_description").agg(
        F.count(F.lit(1)).alias("discharges"),
        F.count_if("in_hospital_mortality").alias("deaths"),
        F.sum("length_of_stay_number").cast("bigint").alias("total_days"))
    return g.select(
        "discharge_year", "apr_drg_code_with_description", "discharges", "deaths",
        safe_ratio("deaths", "discharges").alias("mortality_rate"), "total_days",
        safe_ratio("total_days", "discharges").alias("mean_length_of_stay"),
        safe_ratio("deaths", "total_days").alias("deaths_per_patient_day"))


def statewide_drg_mortality_job(spark: SparkSession, root: str) -> DataFrame:
    """Volume, deaths, rate and mean stay per year and DRG, zero-death groups kept.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return statewide_drg_mortality(prepared_from_tables(spark, root))


FACILITY_DRG_MORTALITY_COMPARISON_SQL = "WITH " + PREPARED_DISCHARGES_SQL + r""",
f AS (
  SELECT discharge_year, facility_id, apr_drg_code_with_description, count(*) AS discharges,
         count(*) FILTER (WHERE in_hospital_mortality) AS deaths
  FROM prep GROUP BY discharge_year, facility_id, apr_drg_code_with_description),
s AS (
  SELECT discharge_year, apr_drg_code_with_description, sum(discharges) AS state_discharges,
         sum(deaths) AS state_deaths
  FROM f GROUP BY discharge_year, apr_drg_code_with_description)
SELECT f.discharge_year, f.facility_id, f.apr_drg_code_with_description, f.discharges, f.deaths,
       f.deaths / f.discharges AS rate, CAST(s.state_discharges AS BIGINT) AS state_discharges,
       CAST(s.state_deaths AS BIGINT) AS state_deaths, s.state_deaths / s.state_discharges AS state_rate,
       CASE WHEN s.state_deaths = 0 THEN NULL ELSE (f.deaths / f.discharges) / (s.state_deaths / s.state_discharges) END
         AS rate_ratio
FROM f JOIN s USING (discharge_year, apr_drg_code_with_description)
WHERE f.discharges >= 10"""


def facility_drg_mortality_comparison(prepared: DataFrame, min_discharges: int = 10) -> DataFrame:
    """Each facility's DRG death rate beside the statewide rate for that year and DRG.

    The facility-level aggregate is computed once; the statewide totals are a
    window over it partitioned by (year, DRG), so no second pass over the rows
    and no join is needed.
    """
    f = prepared.groupBy("discharge_year", "facility_id", "apr_drg_code_with_description").agg(
        F.count(F.lit(1)).alias("discharges"), F.count_if("in_hospital_mortality").alias("deaths"))
    w = Window.partitionBy("discharge_year", "apr_drg_code_with_description")
    out = (f.withColumn("state_discharges", F.sum("discharges").over(w).cast("bigint"))
           .withColumn("state_deaths", F.sum("deaths").over(w).cast("bigint"))
           .where(F.col("discharges") >= min_discharges))
    rate = safe_ratio("deaths", "discharges")
    state_rate = safe_ratio("state_deaths", "state_discharges")
    return out.select(
        "discharge_year", "facility_id", "apr_drg_code_with_description", "discharges", "deaths",
        rate.alias("rate"), "state_discharges", "state_deaths", state_rate.alias("state_rate"),
        F.when(F.col("state_deaths") != 0, F.try_divide(rate, state_rate)).alias("rate_ratio"))


def facility_drg_mortality_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    """Each facility's DRG death rate beside the statewide rate for that year and DRG.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return facility_drg_mortality_comparison(prepared_from_tables(spark, root))


FACILITY_YEAR_MORTALITY_TREND_SQL = "WITH " + CURRENT_DISCHARGES_SQL + r""",
g AS (
  SELECT facility_id, discharge_year, count(*) AS discharges,
         count(*) FILTER (WHERE patient_disposition = 'Expired') AS deaths
  FROM cur WHERE facility_id IS NOT NULL GROUP BY facility_id, discharge_year),
r AS (SELECT *, deaths / discharges AS rate FROM g)
SELECT a.facility_id, a.discharge_year, a.discharges, a.deaths, a.rate, b.rate AS previous_rate,
       a.rate - b.rate AS change
FROM r a LEFT JOIN r b ON a.facility_id = b.facility_id AND b.discharge_year = a.discharge_year - 1"""


def facility_year_mortality_trend(current: DataFrame) -> DataFrame:
    """Death rate per facility and year beside the same facility's rate one year earlier."""
    g = (current.where(F.col("facility_id").isNotNull()).groupBy("facility_id", "discharge_year").agg(
        F.count(F.lit(1)).alias("discharges"), F.count_if(expired_flag()).alias("deaths"))
        .withColumn("rate", safe_ratio("deaths", "discharges")))
    w = Window.partitionBy("facility_id").orderBy("discharge_year")
    prev_year = F.lag("discharge_year").over(w)
    prev_rate = F.lag("rate").over(w)
    out = g.withColumn("previous_rate",
                       F.when(prev_year == F.col("discharge_year") - 1, prev_rate))
    return out.select("facility_id", "discharge_year", "discharges", "deaths", "rate", "previous_rate",
                      (F.col("rate") - F.col("previous_rate")).alias("change"))


def facility_year_mortality_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Death rate per facility and year beside the same facility's rate one year earlier.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return facility_year_mortality_trend(_current(spark, root))


SEVERITY_RISK_MORTALITY_SQL = "WITH " + CURRENT_DISCHARGES_SQL + r"""
SELECT discharge_year, apr_severity_of_illness_code, apr_risk_of_mortality, count(*) AS discharges,
       count(*) FILTER (WHERE patient_disposition = 'Expired') AS deaths,
       count(*) FILTER (WHERE patient_disposition = 'Expired') / count(*) AS rate
FROM cur GROUP BY discharge_year, apr_severity_of_illness_code, apr_risk_of_mortality"""


def severity_risk_mortality(current: DataFrame) -> DataFrame:
    """Death rate per year, severity code and mortality risk; null values form their own groups."""
    g = current.groupBy("discharge_year", "apr_severity_of_illness_code", "apr_risk_of_mortality").agg(
        F.count(F.lit(1)).alias("discharges"), F.count_if(expired_flag()).alias("deaths"))
    return g.withColumn("rate", safe_ratio("deaths", "discharges"))


def severity_risk_mortality_job(spark: SparkSession, root: str) -> DataFrame:
    """Death rate per year, severity code and mortality risk; null values form their own groups.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return severity_risk_mortality(_current(spark, root))


PAYER_MIX_BY_FACILITY_SQL = "WITH " + CURRENT_DISCHARGES_SQL + r""",
g AS (
  SELECT discharge_year, facility_id, source_of_payment_1, count(*) AS discharges
  FROM cur WHERE facility_id IS NOT NULL GROUP BY discharge_year, facility_id, source_of_payment_1)
SELECT *, discharges / sum(discharges) OVER (PARTITION BY discharge_year, facility_id) AS share FROM g"""


def payer_mix_by_facility(current: DataFrame) -> DataFrame:
    """Share of each facility-year's discharges per primary payer (null payer included)."""
    g = (current.where(F.col("facility_id").isNotNull())
         .groupBy("discharge_year", "facility_id", "source_of_payment_1")
         .agg(F.count(F.lit(1)).alias("discharges")))
    total = F.sum("discharges").over(Window.partitionBy("discharge_year", "facility_id"))
    return g.withColumn("share", safe_ratio(F.col("discharges"), total))


def payer_mix_by_facility_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of each facility-year's discharges per primary payer (null payer included).

    Reads the tables under ``root`` and uses the default parameters.
    """
    return payer_mix_by_facility(_current(spark, root))


PAYER_MIX_TREND_SQL = "WITH " + CURRENT_DISCHARGES_SQL + r""",
g AS (SELECT discharge_year, source_of_payment_1, count(*) AS discharges FROM cur
      GROUP BY discharge_year, source_of_payment_1),
s AS (SELECT *, discharges / sum(discharges) OVER (PARTITION BY discharge_year) AS share FROM g)
SELECT a.discharge_year, a.source_of_payment_1, a.discharges, a.share, b.share AS previous_share,
       a.share - b.share AS change
FROM s a LEFT JOIN s b ON b.discharge_year = a.discharge_year - 1
  AND b.source_of_payment_1 IS NOT DISTINCT FROM a.source_of_payment_1"""


def payer_mix_trend(current: DataFrame) -> DataFrame:
    """Statewide share of discharges per primary payer and year, beside the previous year's share.

    The null payer is its own group.  Shares come from one aggregate and a
    window over the small (year, payer) table; the previous year is a lag per
    payer, used only when it is exactly one year earlier.
    """
    g = current.groupBy("discharge_year", "source_of_payment_1").agg(F.count(F.lit(1)).alias("discharges"))
    g = g.withColumn("share", safe_ratio(F.col("discharges"), F.sum("discharges").over(
        Window.partitionBy("discharge_year"))))
    w = Window.partitionBy("source_of_payment_1").orderBy("discharge_year")
    prev = F.when(F.lag("discharge_year").over(w) == F.col("discharge_year") - 1, F.lag("share").over(w))
    out = g.withColumn("previous_share", prev)
    return out.select("discharge_year", "source_of_payment_1", "discharges", "share", "previous_share",
                      (F.col("share") - F.col("previous_share")).alias("change"))


def payer_mix_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Statewide share of discharges per primary payer and year, beside the previous year's share.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return payer_mix_trend(_current(spark, root))


AGE_GROUP_LOS_SUMMARY_SQL = "WITH " + PREPARED_DISCHARGES_SQL + r"""
SELECT discharge_year, age_group, count(*) AS discharges, avg(length_of_stay_number) AS mean_length_of_stay,
       quantile_cont(length_of_stay_number, 0.5) AS median_length_of_stay
FROM prep WHERE age_group IS NOT NULL GROUP BY discharge_year, age_group"""


def age_group_los_summary(prepared: DataFrame) -> DataFrame:
    """Discharges, mean and exact median stay per year and age group."""
    compact = value_counts(prepared.where(F.col("age_group").isNotNull()), ["discharge_year", "age_group"],
                           "length_of_stay_number")
    med = exact_percentiles(compact, ["discharge_year", "age_group"], "length_of_stay_number", [0.5],
                            ["median_length_of_stay"])
    means = compact.groupBy("discharge_year", "age_group").agg(
        F.try_divide(F.sum(F.col("length_of_stay_number") * F.col("_n")).cast("double"),
                     F.sum("_n").cast("double")).alias("mean_length_of_stay"))
    return med.join(means, ["discharge_year", "age_group"]).select(
        "discharge_year", "age_group", F.col("n").alias("discharges"), "mean_length_of_stay",
        "median_length_of_stay")


def age_group_los_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Discharges, mean and exact median stay per year and age group.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return age_group_los_summary(prepared_from_tables(spark, root))


# --- percentiles ---------------------------------------------------------------------

PERCENTILES = [0.01, 0.05, 0.25, 0.50, 0.75, 0.95, 0.99]
PERCENTILE_NAMES = ["p01", "p05", "p25", "p50", "p75", "p95", "p99"]

DRG_LOS_PERCENTILES_SQL = "WITH " + PREPARED_DISCHARGES_SQL + r"""
SELECT discharge_year, apr_drg_code_with_description, count(*) AS n,
  quantile_cont(length_of_stay_number, 0.01) AS p01, quantile_cont(length_of_stay_number, 0.05) AS p05,
  quantile_cont(length_of_stay_number, 0.25) AS p25, quantile_cont(length_of_stay_number, 0.50) AS p50,
  quantile_cont(length_of_stay_number, 0.75) AS p75, quantile_cont(length_of_stay_number, 0.95) AS p95,
  quantile_cont(length_of_stay_number, 0.99) AS p99
FROM prep GROUP BY discharge_year, apr_drg_code_with_description"""


def drg_los_percentiles(prepared: DataFrame) -> DataFrame:
    """Exact interpolated stay percentiles per year and DRG.

    Rows are compacted to (group, stay, count) first; the percentile buffer of
    a group then holds at most one entry per distinct stay (121 values).
    """
    keys = ["discharge_year", "apr_drg_code_with_description"]
    compact = value_counts(prepared, keys, "length_of_stay_number")
    return exact_percentiles(compact, keys, "length_of_stay_number", PERCENTILES, PERCENTILE_NAMES)


def drg_los_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact interpolated stay percentiles per year and DRG.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return drg_los_percentiles(prepared_from_tables(spark, root))


def drg_los_percentiles_approx(prepared: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate stay percentiles (p25 to p99) per year and DRG with a bounded rank error.

    ``percentile_approx`` keeps a fixed-size summary per group (relative rank
    error ``1 / accuracy``; the default 10,000 gives 0.0001, well inside a
    0.01 bound) and always returns a value present in the group.  Use it for
    continuous columns or very large groups where exact percentiles are too
    costly.
    """
    keys = ["discharge_year", "apr_drg_code_with_description"]
    ps = [0.25, 0.50, 0.75, 0.95, 0.99]
    arr = F.percentile_approx(F.col("length_of_stay_number"), ps, accuracy)
    g = prepared.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), arr.alias("_p"))
    return g.select(*keys, "n", *[F.col("_p")[i].cast("double").alias(nm)
                                   for i, nm in enumerate(["p25", "p50", "p75", "p95", "p99"])])


def drg_los_percentiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate stay percentiles (p25 to p99) per year and DRG with a bounded rank error.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return drg_los_percentiles_approx(prepared_from_tables(spark, root))


# --- category breakdowns -------------------------------------------------------------

DRG_CATEGORY_CROSSTAB_SQL = "WITH " + PREPARED_DISCHARGES_SQL + r""",
d AS (
  SELECT discharge_year, facility_id, apr_drg_code_with_description, 'age_group' AS dimension, age_group AS category FROM prep
  UNION ALL SELECT discharge_year, facility_id, apr_drg_code_with_description, 'severity',
         apr_severity_of_illness_code_with_description FROM prep
  UNION ALL SELECT discharge_year, facility_id, apr_drg_code_with_description, 'mortality_risk', apr_risk_of_mortality FROM prep
  UNION ALL SELECT discharge_year, facility_id, apr_drg_code_with_description, 'gender', gender FROM prep
  UNION ALL SELECT discharge_year, facility_id, apr_drg_code_with_description, 'payer', source_of_payment_1 FROM prep)
SELECT discharge_year, facility_id, apr_drg_code_with_description, dimension, category, count(*) AS discharges
FROM d WHERE category IS NOT NULL
GROUP BY discharge_year, facility_id, apr_drg_code_with_description, dimension, category"""


def drg_category_crosstab(prepared: DataFrame) -> DataFrame:
    """Long-form DRG counts by age group, severity, risk, gender and payer per facility-year.

    All five breakdowns come from one scan: each row expands into one entry
    per dimension and a single aggregate counts them.  Undeclared values are
    kept as their own categories; empty cells are absent.
    """
    keys = ["discharge_year", "facility_id", "apr_drg_code_with_description"]
    exploded = prepared.select(*keys, F.explode(breakdown_entries(prepared)).alias("e")).select(*keys, "e.*")
    return (exploded.where(F.col("category").isNotNull())
            .groupBy(*keys, "dimension", "category").agg(F.count(F.lit(1)).alias("discharges")))


def drg_category_crosstab_job(spark: SparkSession, root: str) -> DataFrame:
    """Long-form DRG counts by age group, severity, risk, gender and payer per facility-year.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return drg_category_crosstab(prepared_from_tables(spark, root))


def _profile_sql(extra_filter: str = "") -> str:
    cats = []
    for _, (col, values, prefix) in BREAKDOWNS.items():
        for v in values:
            lit = v.replace("'", "''")
            cats.append(f"count(*) FILTER (WHERE {col} = '{lit}') AS \"{prefix}{v}\"")
    pct = ",\n  ".join(f"quantile_cont(length_of_stay_number, {p}) AS length_of_stay_number_percentile_{n[1:]}th"
                        for p, n in zip(PERCENTILES, PERCENTILE_NAMES))
    return "WITH " + PREPARED_DISCHARGES_SQL + """,
labels AS (SELECT discharge_year, facility_id,
                  first(facility_id_with_description ORDER BY row_id) AS facility_id_with_description
           FROM prep WHERE discharge_year = 2014""" + extra_filter + """ GROUP BY discharge_year, facility_id)
SELECT p.discharge_year, p.facility_id, l.facility_id_with_description, p.apr_drg_code_with_description,
  count(*) AS number_of_discharges, count(*) FILTER (WHERE in_hospital_mortality) AS in_hospital_mortality_sum,
  count(*) FILTER (WHERE in_hospital_mortality) / count(*) AS in_hospital_mortality_rate,
  avg(length_of_stay_number) AS length_of_stay_number_mean,
  CAST(sum(length_of_stay_number) AS BIGINT) AS length_of_stay_number_sum,
  """ + pct + ",\n  " + ",\n  ".join(cats) + """
FROM prep p JOIN labels l USING (discharge_year, facility_id)
WHERE p.discharge_year = 2014""" + extra_filter.replace("facility_id", "p.facility_id") + """
GROUP BY p.discharge_year, p.facility_id, l.facility_id_with_description, p.apr_drg_code_with_description"""


def statewide_drg_profile(prepared: DataFrame, years: list[int] | None = None,
                          extra_categories: dict[str, list[str]] | None = None) -> DataFrame:
    """The wide per facility-year-DRG profile: volume, deaths, stay statistics and breakdowns.

    One aggregate over the prepared rows computes everything: row count,
    deaths, stay mean, sum and seven exact percentiles, and one ``count_if``
    per declared category (27 columns, named ``<prefix><value>``, 0 when
    empty).  ``extra_categories`` adds columns for undeclared values found by
    ``undeclared_categories`` so that no rows drop out of the breakdown.
    The facility label is taken from the facility-year's lowest row id.
    """
    rows = prepared if years is None else prepared.where(F.col("discharge_year").isin(list(years)))
    keys = ["discharge_year", "facility_id", "apr_drg_code_with_description"]
    los = F.col("length_of_stay_number")
    aggs = [
        F.count(F.lit(1)).alias("number_of_discharges"),
        F.count_if("in_hospital_mortality").alias("in_hospital_mortality_sum"),
        F.avg(los).alias("length_of_stay_number_mean"),
        F.sum(los).cast("bigint").alias("length_of_stay_number_sum"),
        F.percentile(los, F.array(*[F.lit(p) for p in PERCENTILES])).alias("_p"),
        F.min(F.struct("row_id", "facility_id_with_description")).alias("_label"),
    ]
    for dim, (col, values, prefix) in BREAKDOWNS.items():
        for v in list(values) + list((extra_categories or {}).get(dim, [])):
            aggs.append(F.count_if(F.col(col) == v).alias(prefix + v))
    g = rows.groupBy(*keys).agg(*aggs)
    # the lowest row id of the facility-year is the lowest of its groups' lowest ones
    facility_year = Window.partitionBy("discharge_year", "facility_id")
    out = g.withColumn("facility_id_with_description", F.min("_label").over(facility_year)["facility_id_with_description"])
    pct = [F.col("_p")[i].alias(f"length_of_stay_number_percentile_{nm[1:]}th")
           for i, nm in enumerate(PERCENTILE_NAMES)]
    cat_cols = [c for c in g.columns if c not in keys + [a for a in (
        "number_of_discharges", "in_hospital_mortality_sum", "length_of_stay_number_mean",
        "length_of_stay_number_sum", "_p", "_label")]]
    return out.select(
        "discharge_year", "facility_id", "facility_id_with_description", "apr_drg_code_with_description",
        "number_of_discharges", "in_hospital_mortality_sum",
        safe_ratio("in_hospital_mortality_sum", "number_of_discharges").alias("in_hospital_mortality_rate"),
        "length_of_stay_number_mean", "length_of_stay_number_sum", *pct,
        *[F.col(f"`{c}`") for c in cat_cols])


# The 2014 profile, one row per facility and DRG with the 27 declared category columns.
STATEWIDE_DRG_PROFILE_SQL = _profile_sql()


def statewide_drg_profile_job(spark: SparkSession, root: str, years: list[int] | None = None) -> DataFrame:
    """The wide per facility-year-DRG profile: volume, deaths, stay statistics and breakdowns.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return statewide_drg_profile(prepared_from_tables(spark, root), years=years or [2014])


# The facility examined when none is named: the id with the most landed rows in the year (ties by id).
BUSIEST_FACILITY_ID_SQL = """(SELECT facility_id FROM discharges WHERE discharge_year = 2014 AND facility_id IS NOT NULL
   GROUP BY facility_id ORDER BY count(*) DESC, facility_id LIMIT 1)"""

FACILITY_DRG_PROFILE_SQL = _profile_sql(" AND facility_id = " + BUSIEST_FACILITY_ID_SQL)


def busiest_facility_id(landed: DataFrame, year: int = 2014) -> int | None:
    """The facility id with the most landed rows in ``year`` (ties by id)."""
    top = (landed.where((F.col("discharge_year") == year) & F.col("facility_id").isNotNull())
           .groupBy("facility_id").count().orderBy(F.col("count").desc(), F.col("facility_id")).first())
    return top["facility_id"] if top else None


def facility_drg_profile(current: DataFrame, facility_id: int, year: int = 2014) -> DataFrame:
    """The DRG profile of one facility-year: the statewide profile restricted to that facility and year."""
    from carelens.plans.preparation import prepared_rows

    rows = current.where((F.col("facility_id") == facility_id) & (F.col("discharge_year") == year))
    return statewide_drg_profile(prepared_rows(rows))


def facility_drg_profile_job(spark: SparkSession, root: str, facility_id: int | None = None,
                             year: int = 2014) -> DataFrame:
    """The DRG profile of one facility-year: the statewide profile restricted to that facility and year.

    Reads the tables under ``root`` and uses the default parameters.
    """
    landed = read_table(spark, root, "discharges")
    fid = facility_id if facility_id is not None else busiest_facility_id(landed, year)
    # Only this facility-year's records are shuffled to pick current versions.
    current = current_rows_where(landed, (F.col("facility_id") == fid) & (F.col("discharge_year") == year))
    return facility_drg_profile(current, fid, year)


LOS_OUTLIER_FACILITIES_SQL = "WITH " + PREPARED_DISCHARGES_SQL + r""",
f AS (SELECT discharge_year, apr_drg_code_with_description, facility_id, count(*) AS discharges,
             avg(length_of_stay_number) AS mean_length_of_stay
      FROM prep GROUP BY discharge_year, apr_drg_code_with_description, facility_id HAVING count(*) >= 10),
q AS (SELECT discharge_year, apr_drg_code_with_description, quantile_cont(mean_length_of_stay, 0.25) AS group_q1,
             quantile_cont(mean_length_of_stay, 0.75) AS group_q3
      FROM f GROUP BY discharge_year, apr_drg_code_with_description HAVING count(*) >= 4),
o AS (SELECT f.*, group_q1, group_q3, group_q1 - 1.5 * (group_q3 - group_q1) AS low_fence,
             group_q3 + 1.5 * (group_q3 - group_q1) AS high_fence
      FROM f JOIN q ON f.discharge_year = q.discharge_year
                   AND f.apr_drg_code_with_description = q.apr_drg_code_with_description)
SELECT *, CASE WHEN mean_length_of_stay > high_fence THEN 'high' ELSE 'low' END AS direction
FROM o WHERE mean_length_of_stay > high_fence OR mean_length_of_stay < low_fence"""


def los_outlier_facilities(prepared: DataFrame, min_discharges: int = 10, min_facilities: int = 4) -> DataFrame:
    """Facilities whose mean stay for a DRG and year lies outside the box-plot fences of all facilities.

    Per (year, DRG), each facility with at least ``min_discharges`` prepared
    rows has a mean stay; among groups with at least ``min_facilities`` such
    facilities, the quartiles of those means give fences at 1.5 IQR, and a
    facility beyond a fence is reported as ``high`` or ``low``.  Facility
    means come from one aggregate; the quartiles are exact over the (small)
    table of facility means.
    """
    keys = ["discharge_year", "apr_drg_code_with_description"]
    fac = (prepared.groupBy(*keys, "facility_id").agg(
        F.count(F.lit(1)).alias("discharges"), F.avg("length_of_stay_number").alias("mean_length_of_stay"))
        .where(F.col("discharges") >= min_discharges))
    quart = fac.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_facilities"),
        F.percentile(F.col("mean_length_of_stay"), F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    quart = (quart.where(F.col("_facilities") >= min_facilities)
             .select(*keys, F.col("_q")[0].alias("group_q1"), F.col("_q")[1].alias("group_q3")))
    iqr = F.col("group_q3") - F.col("group_q1")
    out = (fac.join(quart, keys)
           .withColumn("low_fence", F.col("group_q1") - 1.5 * iqr)
           .withColumn("high_fence", F.col("group_q3") + 1.5 * iqr))
    direction = (F.when(F.col("mean_length_of_stay") > F.col("high_fence"), F.lit("high"))
                 .when(F.col("mean_length_of_stay") < F.col("low_fence"), F.lit("low")))
    return (out.withColumn("direction", direction).where(F.col("direction").isNotNull())
            .select(*keys, "facility_id", "discharges", "mean_length_of_stay", "group_q1", "group_q3",
                    "low_fence", "high_fence", "direction"))


def los_outlier_facilities_job(spark: SparkSession, root: str) -> DataFrame:
    """Facilities whose mean stay for a DRG and year lies outside the box-plot fences of all facilities.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return los_outlier_facilities(prepared_from_tables(spark, root))


DRG_VOLUME_CONCENTRATION_SQL = "WITH " + PREPARED_DISCHARGES_SQL + r""",
f AS (SELECT discharge_year, apr_drg_code_with_description, facility_id, count(*) AS n FROM prep
      GROUP BY discharge_year, apr_drg_code_with_description, facility_id),
r AS (SELECT *, row_number() OVER (PARTITION BY discharge_year, apr_drg_code_with_description
                                   ORDER BY n DESC, facility_id) AS k,
             n / sum(n) OVER (PARTITION BY discharge_year, apr_drg_code_with_description) AS share FROM f)
SELECT discharge_year, apr_drg_code_with_description, CAST(sum(n) AS BIGINT) AS discharges, count(*) AS facilities,
       sum(share) FILTER (WHERE k = 1) AS top_facility_share, sum(share) FILTER (WHERE k <= 5) AS top_five_share,
       sum(share * share) AS herfindahl
FROM r GROUP BY discharge_year, apr_drg_code_with_description"""


def drg_volume_concentration(prepared: DataFrame) -> DataFrame:
    """How concentrated each DRG's discharges are across facilities, per year.

    ``top_facility_share`` and ``top_five_share`` are the shares of the busiest one and
    five facilities (ties by facility id); ``herfindahl`` is the sum of
    squared facility shares (1 when one facility has them all).  Rows are
    reduced per facility first; the ranking window runs over that small table.
    """
    keys = ["discharge_year", "apr_drg_code_with_description"]
    fac = prepared.groupBy(*keys, "facility_id").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    ranked = (fac.withColumn("_k", F.row_number().over(group.orderBy(F.col("_n").desc(), F.col("facility_id"))))
              .withColumn("_share", safe_ratio(F.col("_n"), F.sum("_n").over(group))))
    return ranked.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("discharges"), F.count(F.lit(1)).alias("facilities"),
        F.sum(F.when(F.col("_k") == 1, F.col("_share"))).alias("top_facility_share"),
        F.sum(F.when(F.col("_k") <= 5, F.col("_share"))).alias("top_five_share"),
        F.sum(F.col("_share") * F.col("_share")).alias("herfindahl"))


def drg_volume_concentration_job(spark: SparkSession, root: str) -> DataFrame:
    """How concentrated each DRG's discharges are across facilities, per year.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return drg_volume_concentration(prepared_from_tables(spark, root))


# Dispositions that are not a destination: going home, and death in hospital.
HOME_DISPOSITIONS = ["Home or Self Care", "Home w/ Home Health Services", "Expired"]

TRANSFER_DESTINATIONS_SQL = "WITH " + CURRENT_DISCHARGES_SQL + r""",
f AS (SELECT discharge_year, facility_id, patient_disposition, count(*) AS discharges FROM cur
      WHERE facility_id IS NOT NULL GROUP BY discharge_year, facility_id, patient_disposition),
t AS (SELECT *, discharges / sum(discharges) OVER (PARTITION BY discharge_year, facility_id) AS share FROM f)
SELECT discharge_year, facility_id, patient_disposition, discharges, share FROM t
WHERE patient_disposition IS NOT NULL
  AND patient_disposition NOT IN ('Home or Self Care', 'Home w/ Home Health Services', 'Expired')"""


def transfer_destinations(current: DataFrame, home: list[str] | None = None) -> DataFrame:
    """Per facility and year, discharges to each destination other than home, with their share of all discharges.

    Home and in-hospital death are not destinations.  The share is over all
    the facility-year's discharges (home, deaths and unknown dispositions
    included), so the listed shares sum to the fraction sent elsewhere.  One aggregate per (year, facility, disposition) and a window
    over that small table.
    """
    g = (current.where(F.col("facility_id").isNotNull())
         .groupBy("discharge_year", "facility_id", "patient_disposition").agg(F.count(F.lit(1)).alias("discharges")))
    g = g.withColumn("share", safe_ratio(F.col("discharges"), F.sum("discharges").over(
        Window.partitionBy("discharge_year", "facility_id"))))
    away = F.col("patient_disposition").isNotNull() & ~F.col("patient_disposition").isin(home or HOME_DISPOSITIONS)
    return g.where(away).select("discharge_year", "facility_id", "patient_disposition", "discharges", "share")


def transfer_destinations_job(spark: SparkSession, root: str) -> DataFrame:
    """Per facility and year, discharges to each destination other than home, with their share of all
    discharges.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return transfer_destinations(_current(spark, root))
