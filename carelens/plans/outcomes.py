"""Facility outcomes in context: what the case mix would lead one to expect, and how published rates changed later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions import expired_flag, safe_ratio
from carelens.plans.preparation import PREPARED_DISCHARGES_SQL, prepared_from_tables
from carelens.sources.tables import read_table

FACILITY_EXPECTED_OUTCOMES_SQL = "WITH " + PREPARED_DISCHARGES_SQL + """,
e AS (SELECT *, count_if(in_hospital_mortality) OVER (PARTITION BY discharge_year, apr_drg_code, apr_risk_of_mortality)
                  / count(*) OVER (PARTITION BY discharge_year, apr_drg_code, apr_risk_of_mortality) AS death,
                avg(length_of_stay_number) OVER (PARTITION BY discharge_year, apr_drg_code, apr_severity_of_illness_code) AS days FROM prep),
f AS (SELECT discharge_year, facility_id, count(*) AS discharges, count_if(in_hospital_mortality)::BIGINT AS deaths, sum(death) AS expected_deaths,
             CAST(sum(length_of_stay_number) AS BIGINT) AS total_days, sum(days) AS expected_days FROM e GROUP BY ALL)
SELECT discharge_year, facility_id, discharges, deaths, expected_deaths, deaths / nullif(expected_deaths, 0) AS mortality_ratio,
       total_days, expected_days, total_days / nullif(expected_days, 0) AS stay_ratio FROM f"""


def facility_expected_outcomes(prepared: DataFrame) -> DataFrame:
    """Deaths and patient days per facility and year against those expected from its case mix.

    A row's expected death is the statewide share of deaths in its year, diagnosis group and
    risk of mortality; its expected stay is the mean of its year, group and severity.
    Rows are first counted per facility and stratum, so the statewide rates come from that small table.
    """
    strata = ["discharge_year", "apr_drg_code", "apr_risk_of_mortality", "apr_severity_of_illness_code"]
    cells = prepared.groupBy("facility_id", *strata).agg(
        F.count("*").alias("n"), F.count_if("in_hospital_mortality").alias("dead"), F.sum("length_of_stay_number").alias("days"))
    by_risk, by_severity = Window.partitionBy(*strata[:3]), Window.partitionBy(*strata[:2], strata[3])
    share = lambda part, window: F.col("n") * F.sum(part).over(window) / F.sum("n").over(window)
    cells = cells.withColumn("expected_deaths", share("dead", by_risk)).withColumn("expected_days", share("days", by_severity))
    sums = cells.groupBy("discharge_year", "facility_id").agg(
        F.sum("n").alias("discharges"), F.sum("dead").alias("deaths"), F.sum("expected_deaths").alias("expected_deaths"),
        F.sum("days").alias("total_days"), F.sum("expected_days").alias("expected_days"))
    return sums.select("discharge_year", "facility_id", "discharges", "deaths", "expected_deaths",
                       safe_ratio("deaths", "expected_deaths").alias("mortality_ratio"), "total_days", "expected_days",
                       safe_ratio("total_days", "expected_days").alias("stay_ratio"))


def facility_expected_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return facility_expected_outcomes(prepared_from_tables(spark, root))


PUBLISHED_MORTALITY_HISTORY_SQL = """WITH b AS (SELECT year(min(updated_at)) + 1 AS lo, year(max(updated_at)) + 1 AS hi FROM discharges),
t AS (SELECT make_timestamptz(CAST(unnest(generate_series(lo, hi)) AS BIGINT), 1, 1, 0, 0, 0) AS snapshot_at FROM b),
v AS (SELECT t.snapshot_at, d.* FROM t JOIN discharges d ON d.updated_at < t.snapshot_at
      QUALIFY row_number() OVER (PARTITION BY t.snapshot_at, d.row_id ORDER BY d.updated_at DESC) = 1),
c AS (SELECT snapshot_at, discharge_year, facility_id, count(*) AS discharges, count_if(patient_disposition = 'Expired')::BIGINT AS deaths,
             count_if(patient_disposition = 'Expired') / count(*) AS rate
      FROM v WHERE facility_id IS NOT NULL GROUP BY ALL)
SELECT c.*, c.rate - p.rate AS rate_change
FROM c LEFT JOIN c p ON p.discharge_year = c.discharge_year AND p.facility_id = c.facility_id AND year(p.snapshot_at) = year(c.snapshot_at) - 1"""


def published_mortality_history(landed: DataFrame) -> DataFrame:
    """Each facility and year's death rate as it stood at every new year (UTC), from all versions of its records.

    A version counts from the first new year after its update until the first one after
    the record's next update.  Versions become additions and removals per new year, which a running
    sum turns into the figures of each snapshot, so no version is copied into every snapshot.
    """
    utc_year = lambda c: F.year(F.to_utc_timestamp(c, F.current_timezone()))
    last = landed.agg(utc_year(F.max("updated_at")) + 1).first()[0]
    versions = landed.select("row_id", "updated_at", "discharge_year", "facility_id", expired_flag("patient_disposition").cast("int").alias("dead")).distinct()
    following = F.lead("updated_at").over(Window.partitionBy("row_id").orderBy("updated_at"))
    spans = versions.withColumns({"since": utc_year(F.col("updated_at")) + 1, "until": utc_year(following) + 1}).where(
        "facility_id IS NOT NULL AND (until IS NULL OR until > since)")
    move = lambda year, sign: F.struct(F.col(year).alias("year"), F.lit(sign).alias("sign"))
    moves = spans.select("discharge_year", "facility_id", "dead", F.explode(F.array(move("since", 1), move("until", -1))).alias("m")).where("m.year IS NOT NULL")

    group = ["discharge_year", "facility_id"]
    in_time = Window.partitionBy(*group).orderBy("year")
    changes = moves.groupBy(*group, F.col("m.year").alias("year")).agg(
        F.sum("m.sign").alias("more"), F.sum(F.col("m.sign") * F.col("dead")).alias("more_dead"))
    until = F.coalesce(F.lead("year").over(in_time) - 1, F.lit(last))
    figures = (changes.select(*group, "year", until.alias("until"), F.sum("more").over(in_time).alias("discharges"), F.sum("more_dead").over(in_time).alias("deaths"))
               .where("discharges > 0").select(*group, "discharges", "deaths", F.explode(F.sequence("year", "until")).alias("year")))
    rate = safe_ratio("deaths", "discharges")
    before = F.when(F.lag("year").over(in_time) == F.col("year") - 1, F.lag("rate").over(in_time))
    new_year = F.make_timestamp(F.col("year"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return figures.withColumn("rate", rate).select(new_year.alias("snapshot_at"), *group, "discharges", "deaths", "rate", (F.col("rate") - before).alias("rate_change"))


def published_mortality_history_job(spark: SparkSession, root: str) -> DataFrame:
    return published_mortality_history(read_table(spark, root, "discharges"))
