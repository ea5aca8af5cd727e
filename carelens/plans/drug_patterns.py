"""Nationwide drug patterns: atypical prescribers, ingredients prescribed together, and what brand products cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions import safe_ratio
from carelens.operators.current import PRESCRIPTION_COLUMNS
from carelens.operators.ranking import rank_rows
from carelens.plans.prescribers import DISTINCT_RX_SQL, all_claims_from_tables, generic_shares
from carelens.session import stored_table
from carelens.sources.tables import read_table

ATYPICAL_PRESCRIBERS_SQL = "WITH " + DISTINCT_RX_SQL + """,
g AS (SELECT npi, generic_name, sum(total_claim_count) AS claims FROM rx GROUP BY ALL),
x AS (SELECT npi, generic_name, claims / sum(claims) OVER (PARTITION BY npi) AS share FROM g),
p AS (SELECT DISTINCT npi, specialty_desc FROM rx),
c AS (SELECT specialty_desc, count(*) AS specialty_prescribers FROM p GROUP BY ALL),
m AS (SELECT specialty_desc, generic_name, sum(share) / any_value(specialty_prescribers) AS mean
      FROM p JOIN x USING (npi) JOIN c USING (specialty_desc) GROUP BY ALL),
d AS (SELECT p.npi, p.specialty_desc, sqrt(sum((coalesce(x.share, 0) - m.mean) ** 2)) AS distance,
             arg_min(m.generic_name, (-round(x.share - m.mean, 9), m.generic_name)) FILTER (WHERE x.share IS NOT NULL) AS leading_generic
      FROM p JOIN m USING (specialty_desc) LEFT JOIN x ON x.npi = p.npi AND x.generic_name = m.generic_name GROUP BY ALL)
SELECT npi, specialty_desc, specialty_prescribers, distance,
       row_number() OVER (PARTITION BY specialty_desc ORDER BY round(distance, 9) DESC, npi) AS atypical_rank, leading_generic
FROM d JOIN c USING (specialty_desc)"""


def atypical_prescribers(rx: DataFrame) -> DataFrame:
    """How far each prescriber's generic mix is from the mean mix of its specialty, most atypical first.

    Vectors stay sparse: a prescriber's own generics give their part of the distance, and
    what the specialty's mean has besides them is the rest of the mean's square sum.  So each
    prescriber meets only its own generics, never all of the specialty's or another prescriber.
    """
    pairs = rx.select("npi", "specialty_desc").distinct()
    vectors = stored_table(pairs.join(generic_shares(rx).select("npi", "generic_name", "share"), "npi"), "generic-vectors")
    members = vectors.groupBy("specialty_desc", "npi").agg(F.count("*").alias("n")).groupBy("specialty_desc").agg(F.count("*").alias("specialty_prescribers"))
    means = (vectors.groupBy("specialty_desc", "generic_name").agg(F.sum("share").alias("total")).join(members, "specialty_desc")
             .withColumn("mean", F.col("total") / F.col("specialty_prescribers")))
    whole = Window.partitionBy("specialty_desc")
    means = means.select("specialty_desc", "generic_name", "mean", "specialty_prescribers", F.sum(F.col("mean") ** 2).over(whole).alias("norm"),
                         F.count("*").over(whole).alias("generics"))
    excess = F.col("share") - F.col("mean")
    lead = F.min(F.struct((-F.round(excess, 9)).alias("less"), "generic_name"))["generic_name"]
    sums = vectors.join(means, ["specialty_desc", "generic_name"]).groupBy("npi", "specialty_desc").agg(
        F.first("specialty_prescribers").alias("specialty_prescribers"), F.sum(excess ** 2).alias("own"), F.sum(F.col("mean") ** 2).alias("covered"),
        F.first("norm").alias("norm"), (F.first("generics") - F.count("*")).alias("lacking"), lead.alias("leading_generic"))
    # a prescriber of all the specialty's generics has no rest, and rounding must not make one
    rest = F.when(F.col("lacking") == 0, 0.0).otherwise(F.greatest(F.col("norm") - F.col("covered"), F.lit(0.0)))
    found = sums.withColumn("distance", F.sqrt(F.col("own") + rest))
    ranked = rank_rows(found, [F.col("specialty_desc").asc(), F.round("distance", 9).desc(), F.col("npi").asc()], "place", 0)
    starts = members.select("specialty_desc", F.sum("specialty_prescribers").over(
        Window.orderBy("specialty_desc").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    rank = F.col("place") - F.coalesce("before", F.lit(0)) + 1
    return ranked.join(starts, "specialty_desc").select("npi", "specialty_desc", "specialty_prescribers", "distance", rank.alias("atypical_rank"), "leading_generic")


def atypical_prescribers_job(spark: SparkSession, root: str) -> DataFrame:
    return atypical_prescribers(all_claims_from_tables(spark, root))


CO_PRESCRIBED_GENERICS_SQL = """WITH u AS (SELECT DISTINCT npi, generic_name FROM prescriptions),
n AS (SELECT generic_name, count(*) AS prescribers FROM u GROUP BY ALL),
b AS (SELECT a.generic_name AS generic_a, b.generic_name AS generic_b, count(*) AS prescribers_both
      FROM u a JOIN u b ON a.npi = b.npi AND a.generic_name < b.generic_name GROUP BY ALL)
SELECT generic_a, generic_b, x.prescribers AS prescribers_a, y.prescribers AS prescribers_b, prescribers_both,
       prescribers_both * (SELECT count(DISTINCT npi) FROM u) / (x.prescribers * y.prescribers) AS lift
FROM b JOIN n x ON x.generic_name = generic_a JOIN n y ON y.generic_name = generic_b"""


def co_prescribed_generics(claims: DataFrame) -> DataFrame:
    """Pairs of generics that the same prescribers prescribe, and how much more often than by chance.

    A prescriber's pairs are made from its own list of generics, which the number of
    ingredients on the market bounds, and are counted before the shuffle.
    """
    lists = stored_table(claims.groupBy("npi").agg(F.array_sort(F.collect_set("generic_name")).alias("generics")), "generic-lists")
    each = lists.select(F.explode("generics").alias("generic")).groupBy("generic").agg(F.count("*").alias("prescribers"))
    pairs = (lists.select("generics", F.posexplode("generics").alias("at", "generic_a"))
             .select("generic_a", F.explode(F.slice("generics", F.col("at") + 2, F.size("generics"))).alias("generic_b"))
             .groupBy("generic_a", "generic_b").agg(F.count("*").alias("prescribers_both")))
    for side in "ab":
        pairs = pairs.join(each.select(F.col("generic").alias(f"generic_{side}"), F.col("prescribers").alias(f"prescribers_{side}")), f"generic_{side}")
    lift = F.col("prescribers_both") * F.lit(lists.count()) / (F.col("prescribers_a") * F.col("prescribers_b"))
    return pairs.select("generic_a", "generic_b", "prescribers_a", "prescribers_b", "prescribers_both", lift.alias("lift"))


def co_prescribed_generics_job(spark: SparkSession, root: str) -> DataFrame:
    return co_prescribed_generics(read_table(spark, root, "prescriptions"))


BRAND_TO_GENERIC_SAVINGS_SQL = "WITH " + DISTINCT_RX_SQL + """,
s AS (SELECT generic_name, sum(total_claim_count) FILTER (WHERE drug_name <> generic_name)::BIGINT AS brand_claims,
             sum(total_day_supply) FILTER (WHERE drug_name <> generic_name)::BIGINT AS brand_day_supply,
             sum(total_drug_cost) FILTER (WHERE drug_name <> generic_name) AS brand_cost,
             sum(total_day_supply) FILTER (WHERE drug_name = generic_name)::BIGINT AS unbranded_day_supply,
             sum(total_drug_cost) FILTER (WHERE drug_name = generic_name) AS unbranded_cost
      FROM rx GROUP BY ALL HAVING count_if(drug_name = generic_name) > 0 AND count_if(drug_name <> generic_name) > 0),
c AS (SELECT *, CASE WHEN unbranded_day_supply <> 0 THEN brand_day_supply * unbranded_cost / unbranded_day_supply END AS cost_at_unbranded_price FROM s)
SELECT *, brand_cost - cost_at_unbranded_price AS possible_saving FROM c"""


def brand_to_generic_savings(claims: DataFrame) -> DataFrame:
    """What brand products cost per generic ingredient, and what their days of supply would cost at the unbranded product's price."""
    rows = claims.select(*PRESCRIPTION_COLUMNS, "total_day_supply").distinct().withColumn("brand", F.col("drug_name") != F.col("generic_name"))
    total = lambda column, brand: F.sum(F.when(F.col("brand") == brand, F.col(column)))
    sums = rows.groupBy("generic_name").agg(
        total("total_claim_count", True).alias("brand_claims"), total("total_day_supply", True).alias("brand_day_supply"),
        total("total_drug_cost", True).alias("brand_cost"), total("total_day_supply", False).alias("unbranded_day_supply"),
        total("total_drug_cost", False).alias("unbranded_cost"), F.count_if("brand").alias("n_brand"), F.count("*").alias("n"))
    cost = safe_ratio(F.col("brand_day_supply") * F.col("unbranded_cost"), "unbranded_day_supply")
    return (sums.where("n_brand BETWEEN 1 AND n - 1").drop("n_brand", "n").withColumn("cost_at_unbranded_price", cost)
            .withColumn("possible_saving", F.col("brand_cost") - F.col("cost_at_unbranded_price")))


def brand_to_generic_savings_job(spark: SparkSession, root: str) -> DataFrame:
    return brand_to_generic_savings(read_table(spark, root, "prescriptions"))
