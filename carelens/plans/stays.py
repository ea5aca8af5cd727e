"""Patient-level stays: readmissions, patients per day, and deaths that follow patients through transfers.

Stays are reduced to counts per patient or facility and day wherever that is possible, so that a
patient or facility with very many stays costs no more than its number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions import expired_flag, safe_ratio
from carelens.sources.tables import read_table

READMISSION_DAYS = 30

# Stays once each; repeated rows are equal in all columns.
STAYS_SQL = "s AS (SELECT DISTINCT * FROM patient_stays)"


def distinct_stays(stays: DataFrame) -> DataFrame:
    """Each stay once; copies are equal in all columns and collapse before the shuffle."""
    return stays.select("stay_id", "patient_id", "facility_id", "admission_date", "discharge_date", "patient_disposition").distinct()


READMISSION_PROXY_SQL = "WITH " + STAYS_SQL + """,
i AS (SELECT *, EXISTS (SELECT 1 FROM s r WHERE r.patient_id = s.patient_id AND r.stay_id <> s.stay_id
                        AND r.admission_date BETWEEN s.discharge_date + 1 AND s.discharge_date + 30) AS again
      FROM s WHERE patient_id IS NOT NULL AND facility_id IS NOT NULL AND patient_disposition IS DISTINCT FROM 'Expired')
SELECT CAST(year(discharge_date) AS INTEGER) AS discharge_year, facility_id, count(*) AS index_stays,
       count_if(again)::BIGINT AS readmissions, count_if(again) / count(*) AS readmission_rate
FROM i GROUP BY ALL"""


def readmission_proxy(stays: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Per facility and year of discharge, the share of stays followed by another admission within ``days`` days.

    Stays that ended in death or lack a patient or facility are not counted, but any other
    stay of the patient from the day after discharge on is a readmission.  Arrivals are
    counted per patient and day, and departures look ahead over these days, so stays
    are never paired.
    """
    stays = distinct_stays(stays).where(F.col("patient_id").isNotNull())
    arrivals = stays.groupBy("patient_id", F.unix_date("admission_date").alias("day")).agg(F.count("*").alias("arrivals"))
    # a stay whose dates are the wrong way round must not count as its own readmission
    own = F.date_diff("admission_date", "discharge_date").between(1, days).cast("int").alias("own")
    index = stays.where(F.col("facility_id").isNotNull() & ~expired_flag("patient_disposition"))
    departures = index.groupBy("patient_id", F.unix_date("discharge_date").alias("day"), "facility_id", own).agg(F.count("*").alias("index_stays"))
    ahead = Window.partitionBy("patient_id").orderBy("day").rangeBetween(1, days)
    seen = (departures.unionByName(arrivals, allowMissingColumns=True)
            .withColumn("later", F.coalesce(F.sum("arrivals").over(ahead), F.lit(0))).where(F.col("index_stays").isNotNull()))
    again = F.sum(F.when(F.col("later") > F.col("own"), F.col("index_stays")).otherwise(0))
    counts = seen.groupBy(F.year(F.date_from_unix_date("day")).alias("discharge_year"), "facility_id").agg(
        F.sum("index_stays").alias("index_stays"), again.alias("readmissions"))
    return counts.withColumn("readmission_rate", safe_ratio("readmissions", "index_stays"))


def readmission_proxy_job(spark: SparkSession, root: str) -> DataFrame:
    return readmission_proxy(read_table(spark, root, "patient_stays"))


DAILY_INPATIENT_CENSUS_SQL = "WITH " + STAYS_SQL + """,
d AS (SELECT facility_id, CAST(unnest(generate_series(admission_date, discharge_date - 1, INTERVAL 1 DAY)) AS DATE) AS census_date
      FROM s WHERE facility_id IS NOT NULL),
c AS (SELECT facility_id, census_date, count(*) AS patients FROM d GROUP BY ALL)
SELECT *, patients / max(patients) OVER (PARTITION BY facility_id) AS share_of_peak FROM c"""


def daily_inpatient_census(stays: DataFrame) -> DataFrame:
    """Patients in each facility on every day with any, and their share of the facility's busiest day.

    A patient counts from the day of admission to the day before discharge.  Arrivals and
    departures are summed per facility and day, and a running sum gives the patients; days
    in between are filled in last, so long stays cost no more than short ones.
    """
    stays = distinct_stays(stays).where("facility_id IS NOT NULL AND admission_date < discharge_date")
    moves = stays.select("facility_id", F.explode(F.array(
        F.struct(F.col("admission_date").alias("day"), F.lit(1).alias("move")),
        F.struct(F.col("discharge_date").alias("day"), F.lit(-1).alias("move")))).alias("m"))
    days = moves.groupBy("facility_id", F.col("m.day").alias("day")).agg(F.sum("m.move").alias("change"))
    facility = Window.partitionBy("facility_id")
    steps = days.select("facility_id", "day", F.sum("change").over(facility.orderBy("day")).alias("patients"),
                        F.lead("day").over(facility.orderBy("day")).alias("until")).where("patients > 0")
    steps = steps.withColumn("share_of_peak", safe_ratio("patients", F.max("patients").over(facility)))
    return steps.select("facility_id", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("census_date"), "patients", "share_of_peak")


def daily_inpatient_census_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_inpatient_census(read_table(spark, root, "patient_stays"))


TRANSFER_LINKED_MORTALITY_SQL = "WITH " + STAYS_SQL + """,
o AS (SELECT *, coalesce('p' || patient_id, 's' || stay_id) AS person FROM s WHERE discharge_date >= admission_date),
n AS (SELECT *, coalesce(admission_date > max(discharge_date) OVER (PARTITION BY person ORDER BY admission_date, discharge_date, stay_id
                                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS starts FROM o),
e AS (SELECT *, count_if(starts) OVER (PARTITION BY person ORDER BY admission_date, discharge_date, stay_id) AS episode FROM n),
f AS (SELECT *, first_value(facility_id) OVER (PARTITION BY person, episode ORDER BY admission_date, discharge_date, stay_id) AS first_facility FROM e),
g AS (SELECT first_facility AS facility_id, CAST(year(max(discharge_date)) AS INTEGER) AS discharge_year,
             bool_or(facility_id IS DISTINCT FROM first_facility) AS moved, bool_or(coalesce(patient_disposition = 'Expired', false)) AS died,
             bool_or(coalesce(patient_disposition = 'Expired' AND facility_id = first_facility, false)) AS died_here
      FROM f WHERE first_facility IS NOT NULL GROUP BY person, episode, first_facility)
SELECT facility_id, discharge_year, count(*) AS episodes, count_if(moved)::BIGINT AS transferred, count_if(died)::BIGINT AS deaths,
       count_if(died AND NOT died_here)::BIGINT AS deaths_elsewhere, count_if(died) / count(*) AS mortality_rate
FROM g GROUP BY ALL"""


def care_episodes(stays: DataFrame) -> DataFrame:
    """Add ``person`` and ``episode``: stays of a patient that begin before or on the day when all earlier ones have ended.

    Stays without a patient are an episode each; stays that end before they begin are left out.
    """
    stays = distinct_stays(stays).where("discharge_date >= admission_date")
    person = F.struct("patient_id", F.when(F.col("patient_id").isNull(), F.col("stay_id")).alias("alone")).alias("person")
    order = Window.partitionBy("person").orderBy("admission_date", "discharge_date", "stay_id")
    before = F.max("discharge_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("admission_date") > before, F.lit(True)).cast("long")
    return stays.select("*", person).withColumn("starts", starts).withColumn("episode", F.sum("starts").over(order)).drop("starts")


def transfer_linked_mortality(stays: DataFrame) -> DataFrame:
    """Deaths per first facility of an episode and year of its end, those after a transfer included."""
    first = F.min(F.struct("admission_date", "discharge_date", "stay_id", "facility_id"))["facility_id"]
    place = F.struct("facility_id")  # a null facility is a place as well
    died = expired_flag("patient_disposition")
    episodes = care_episodes(stays).groupBy("person", "episode").agg(
        first.alias("facility_id"), F.year(F.max("discharge_date")).alias("discharge_year"), F.collect_set(place).alias("places"),
        F.bool_or(died).alias("died"), F.collect_set(F.when(died, place)).alias("died_at")).where("facility_id IS NOT NULL")
    here = F.struct("facility_id")
    counts = episodes.groupBy("facility_id", "discharge_year").agg(
        F.count("*").alias("episodes"), F.count_if(F.size("places") > 1).alias("transferred"), F.count_if("died").alias("deaths"),
        F.count_if(F.col("died") & ~F.array_contains("died_at", here)).alias("deaths_elsewhere"))
    return counts.withColumn("mortality_rate", safe_ratio("deaths", "episodes"))


def transfer_linked_mortality_job(spark: SparkSession, root: str) -> DataFrame:
    return transfer_linked_mortality(read_table(spark, root, "patient_stays"))
