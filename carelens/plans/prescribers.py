"""Prescriber claims: per-prescriber summaries, drug tables, registry lookups and generic mixes.

All analyses start from distinct claim rows (exact copies removed), hash
partitioned by ``npi`` once; groupings that include ``npi`` reuse that
partitioning.  Groupings by drug or generic (which are skewed: popular drugs
dominate) rely on the partial aggregate that runs before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.operators.current import PRESCRIPTION_COLUMNS, distinct_prescriptions
from carelens.operators.ranking import rank_few, rank_rows, top_k_per_group
from carelens.operators.stats import box_stats
from carelens.schemas import BOX_SPECIALTIES
from carelens.sources.tables import read_table

DEFAULT_STATE = "DC"

# Distinct claim rows of the whole file, and of one state.
DISTINCT_RX_SQL = "rx AS (SELECT DISTINCT * FROM prescriptions)"
STATE_RX_SQL = "rx AS (SELECT DISTINCT * FROM prescriptions WHERE nppes_provider_state = 'DC')"


def state_claims(claims: DataFrame, state: str) -> DataFrame:
    """Distinct claim rows of one provider state (the filter is pushed into the scan)."""
    return distinct_prescriptions(claims.where(F.col("nppes_provider_state") == state))


def state_claims_from_tables(spark: SparkSession, root: str, state: str = DEFAULT_STATE) -> DataFrame:
    return state_claims(read_table(spark, root, "prescriptions"), state)


def all_claims_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return distinct_prescriptions(read_table(spark, root, "prescriptions"))


def all_claims_unpartitioned(spark: SparkSession, root: str) -> DataFrame:
    """Distinct claim rows of the whole file, for groupings that do not include ``npi``."""
    return read_table(spark, root, "prescriptions").select(*PRESCRIPTION_COLUMNS).distinct()


# --- per prescriber ------------------------------------------------------------------

PRESCRIBER_PROFILE_SQL = "WITH " + STATE_RX_SQL + """
SELECT npi, specialty_desc, CAST(sum(total_claim_count) AS BIGINT) AS total_claim_count, count(*) AS drug_count
FROM rx GROUP BY npi, specialty_desc"""


def prescriber_profile(rx: DataFrame) -> DataFrame:
    """Total claims and number of drug rows per prescriber and specialty."""
    return rx.groupBy("npi", "specialty_desc").agg(
        F.sum("total_claim_count").cast("bigint").alias("total_claim_count"),
        F.count(F.lit(1)).alias("drug_count"))


def prescriber_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Total claims and number of drug rows per prescriber and specialty.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return prescriber_profile(state_claims_from_tables(spark, root))


PRESCRIBER_DRUG_MATRIX_SQL = "WITH " + STATE_RX_SQL + """
SELECT npi, drug_name, CAST(sum(total_claim_count) AS BIGINT) AS total_claim_count FROM rx GROUP BY npi, drug_name"""


def prescriber_drug_matrix(rx: DataFrame) -> DataFrame:
    """Long-form prescriber x drug claim sums (the cells of a wide crosstab)."""
    return rx.groupBy("npi", "drug_name").agg(F.sum("total_claim_count").cast("bigint").alias("total_claim_count"))


def prescriber_drug_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Long-form prescriber x drug claim sums (the cells of a wide crosstab).

    Reads the tables under ``root`` and uses the default parameters.
    """
    return prescriber_drug_matrix(state_claims_from_tables(spark, root))


def wide_drug_matrix(matrix: DataFrame, drugs: list[str], fill: int | None = 0) -> DataFrame:
    """Pivot the long matrix for display, one column per drug of an explicit list."""
    wide = matrix.groupBy("npi").pivot("drug_name", drugs).agg(F.first("total_claim_count"))
    return wide.na.fill(fill) if fill is not None else wide


PRESCRIBER_SPECIALTY_DRUG_TABLE_SQL = "WITH " + STATE_RX_SQL + """,
s AS (SELECT npi, specialty_desc, CAST(sum(total_claim_count) AS BIGINT) AS total_claim_count, count(*) AS drug_count
      FROM rx GROUP BY npi, specialty_desc),
d AS (SELECT npi, drug_name, CAST(sum(total_claim_count) AS BIGINT) AS drug_claims FROM rx GROUP BY npi, drug_name)
SELECT s.npi, s.specialty_desc, d.drug_name, s.total_claim_count, s.drug_count, d.drug_claims
FROM s JOIN d USING (npi)"""


def prescriber_specialty_drug_table(rx: DataFrame) -> DataFrame:
    """Each prescriber-specialty summary joined to the prescriber's per-drug claims.

    Both sides are aggregates of rows already partitioned by ``npi``, so the
    join on ``npi`` needs no further shuffle.
    """
    summary = prescriber_profile(rx)
    drugs = rx.groupBy("npi", "drug_name").agg(F.sum("total_claim_count").cast("bigint").alias("drug_claims"))
    return summary.join(drugs, "npi").select(
        "npi", "specialty_desc", "drug_name", "total_claim_count", "drug_count", "drug_claims")


def prescriber_specialty_drug_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Each prescriber-specialty summary joined to the prescriber's per-drug claims.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return prescriber_specialty_drug_table(state_claims_from_tables(spark, root))


DRUG_CLAIM_TOTAL_SQL = "WITH " + STATE_RX_SQL + """
SELECT drug_name, CAST(sum(total_claim_count) AS BIGINT) AS total_claim_count FROM rx GROUP BY drug_name"""


def drug_claim_total(rx: DataFrame) -> DataFrame:
    """Total claims per drug product."""
    return rx.groupBy("drug_name").agg(F.sum("total_claim_count").cast("bigint").alias("total_claim_count"))


def drug_claim_total_job(spark: SparkSession, root: str) -> DataFrame:
    """Total claims per drug product.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return drug_claim_total(state_claims_from_tables(spark, root))


STATE_PRESCRIPTION_COUNTS_SQL = "WITH " + DISTINCT_RX_SQL + """
SELECT nppes_provider_state, count(*) AS row_count, count(DISTINCT npi) AS prescribers, count(*) < 50000 AS under_row_cap
FROM rx GROUP BY nppes_provider_state"""

# Rows a single capped portal read returns.
PORTAL_ROW_CAP = 50000


def state_prescription_counts(rx: DataFrame, row_cap: int = PORTAL_ROW_CAP) -> DataFrame:
    """Rows and prescribers per state, flagging states small enough for one capped read.

    Rows are partitioned by ``npi``, so rows per (state, npi) are reduced
    where they sit and the state totals come from a small second aggregate.
    """
    per_npi = rx.groupBy("nppes_provider_state", "npi").agg(F.count(F.lit(1)).alias("_rows"))
    g = per_npi.groupBy("nppes_provider_state").agg(
        F.sum("_rows").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("prescribers"))
    return g.select("nppes_provider_state", "row_count", "prescribers",
                    (F.col("row_count") < row_cap).alias("under_row_cap"))


def state_prescription_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows and prescribers per state, flagging states small enough for one capped read.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return state_prescription_counts(all_claims_from_tables(spark, root))


NPI_LENGTH_COUNTS_SQL = """
SELECT CAST(length(CAST(npi AS VARCHAR)) AS INTEGER) AS digits, count(*) AS prescribers
FROM (SELECT DISTINCT npi FROM prescriptions) GROUP BY 1"""


def npi_length_counts(claims: DataFrame) -> DataFrame:
    """Distinct prescriber ids per number of decimal digits (a clean file has only 10)."""
    ids = claims.select("npi").distinct()
    return ids.groupBy(F.length(F.col("npi").cast("string")).cast("int").alias("digits")).agg(
        F.count(F.lit(1)).alias("prescribers"))


def npi_length_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct prescriber ids per number of decimal digits (a clean file has only 10).

    Reads the tables under ``root`` and uses the default parameters.
    """
    return npi_length_counts(read_table(spark, root, "prescriptions"))


PRESCRIBER_REGISTRY_LOOKUP_SQL = """
SELECT p.npi, r.npi IS NOT NULL AS matched, r.entity_type_code, r.provider_last_name_or_org_name,
       r.provider_first_name, r.practice_state, r.taxonomy_code
FROM (SELECT DISTINCT npi FROM prescriptions) p LEFT JOIN provider_registry r ON p.npi = r.npi"""

REGISTRY_COLUMNS = ["entity_type_code", "provider_last_name_or_org_name", "provider_first_name",
                    "practice_state", "taxonomy_code"]


def prescriber_registry_lookup(claims: DataFrame, registry: DataFrame) -> DataFrame:
    """Each distinct prescriber with its registry record (null when the registry lacks it).

    The registry grows with the data, so this is a shuffle join on ``npi``
    unless adaptive execution finds one side small enough to broadcast.
    """
    ids = claims.select("npi").distinct()
    reg = registry.select("npi", *REGISTRY_COLUMNS).withColumn("_matched", F.lit(True))
    return ids.join(reg, "npi", "left").select(
        "npi", F.coalesce(F.col("_matched"), F.lit(False)).alias("matched"), *REGISTRY_COLUMNS)


def prescriber_registry_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct prescriber with its registry record (null when the registry lacks it).

    Reads the tables under ``root`` and uses the default parameters.
    """
    return prescriber_registry_lookup(read_table(spark, root, "prescriptions"),
                                      read_table(spark, root, "provider_registry"))


# --- generic mixes -------------------------------------------------------------------

PRESCRIBER_GENERIC_SHARES_SQL = "WITH " + STATE_RX_SQL + """,
g AS (SELECT npi, generic_name, CAST(sum(total_claim_count) AS BIGINT) AS claims FROM rx GROUP BY npi, generic_name)
SELECT npi, generic_name, claims, claims / sum(claims) OVER (PARTITION BY npi) AS share FROM g"""


def generic_claims(rx: DataFrame) -> DataFrame:
    """Claims per prescriber and generic ingredient, over all products and specialties."""
    return rx.groupBy("npi", "generic_name").agg(F.sum("total_claim_count").cast("bigint").alias("claims"))


def generic_shares(rx: DataFrame) -> DataFrame:
    """Each prescriber's claims per generic as a fraction of its total claims (L1-normalised)."""
    total = F.sum("claims").over(Window.partitionBy("npi"))
    return generic_claims(rx).withColumn("share", F.try_divide(F.col("claims").cast("double"), total.cast("double")))


def prescriber_generic_shares_job(spark: SparkSession, root: str) -> DataFrame:
    """Each prescriber's claims per generic as a fraction of its total claims (L1-normalised).

    Reads the tables under ``root`` and uses the default parameters.
    """
    return generic_shares(state_claims_from_tables(spark, root))


PRESCRIBER_FEATURE_VECTORS_SQL = "WITH " + STATE_RX_SQL + """,
v AS (SELECT generic_name, CAST(row_number() OVER (ORDER BY generic_name) - 1 AS INTEGER) AS generic_index
      FROM (SELECT DISTINCT generic_name FROM rx)),
g AS (SELECT npi, generic_name, CAST(sum(total_claim_count) AS BIGINT) AS claims FROM rx GROUP BY npi, generic_name)
SELECT g.npi, v.generic_index, g.generic_name, g.claims,
       (SELECT count(DISTINCT npi) FROM rx) AS n_prescribers,
       CAST((SELECT count(*) FROM v) AS INTEGER) AS n_generics
FROM g JOIN v USING (generic_name) WHERE g.claims <> 0"""


def generic_vocabulary(rx: DataFrame) -> DataFrame:
    """Distinct generic names in ascending byte order, indexed from 0."""
    names = rx.select("generic_name").distinct()
    return rank_few(names, [F.col("generic_name").asc()], "generic_index", start=0)


def prescriber_feature_vectors(rx: DataFrame) -> DataFrame:
    """Sparse claim vectors ``(npi, generic_index, claims)`` with the matrix dimensions on every row."""
    vocab = generic_vocabulary(rx)
    n_generics = vocab.count()
    n_prescribers = rx.select("npi").distinct().count()
    cells = generic_claims(rx).where(F.col("claims") != 0)
    return cells.join(vocab, "generic_name").select(
        "npi", "generic_index", "generic_name", "claims",
        F.lit(n_prescribers).cast("bigint").alias("n_prescribers"), F.lit(n_generics).cast("int").alias("n_generics"))


def prescriber_feature_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Sparse claim vectors ``(npi, generic_index, claims)`` with the matrix dimensions on every row.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return prescriber_feature_vectors(state_claims_from_tables(spark, root))


PRESCRIBER_POSITIONS_SQL = "WITH " + STATE_RX_SQL + """
SELECT row_number() OVER (ORDER BY specialty_desc, npi) - 1 AS position, npi, specialty_desc
FROM (SELECT DISTINCT npi, specialty_desc FROM rx)"""


def prescriber_units(rx: DataFrame) -> DataFrame:
    """Distinct (npi, specialty_desc) pairs: a prescriber with two specialties is two units."""
    return rx.select("npi", "specialty_desc").distinct()


def prescriber_positions(rx: DataFrame) -> DataFrame:
    """Zero-based positions of prescriber units in specialty, then npi, order."""
    ranked = rank_rows(prescriber_units(rx), [F.col("specialty_desc").asc(), F.col("npi").asc()],
                       "position", start=0)
    return ranked.select("position", "npi", "specialty_desc")


def prescriber_positions_job(spark: SparkSession, root: str) -> DataFrame:
    """Zero-based positions of prescriber units in specialty, then npi, order.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return prescriber_positions(state_claims_from_tables(spark, root))


PRESCRIBER_TOP_GENERICS_SQL = "WITH " + STATE_RX_SQL + """,
g AS (SELECT npi, generic_name, CAST(sum(total_claim_count) AS BIGINT) AS claims FROM rx GROUP BY npi, generic_name),
r AS (SELECT npi, CAST(row_number() OVER (PARTITION BY npi ORDER BY claims DESC, generic_name) AS INTEGER) AS rank,
             generic_name, claims FROM g)
SELECT * FROM r WHERE rank <= 16"""


def prescriber_top_generics(rx: DataFrame, k: int = 16) -> DataFrame:
    """Each prescriber's ``k`` most-claimed generics, ranked from 1 (ties by name)."""
    top = top_k_per_group(generic_claims(rx), ["npi"], [F.col("claims").desc(), F.col("generic_name").asc()], k)
    return top.select("npi", F.col("rank").cast("int"), "generic_name", "claims")


def prescriber_top_generics_job(spark: SparkSession, root: str) -> DataFrame:
    """Each prescriber's ``k`` most-claimed generics, ranked from 1 (ties by name).

    Reads the tables under ``root`` and uses the default parameters.
    """
    return prescriber_top_generics(state_claims_from_tables(spark, root))


# The prescriber shown when none is named: the lowest npi of the default state.
LOWEST_STATE_NPI_SQL = "(SELECT min(npi) FROM prescriptions WHERE nppes_provider_state = 'DC')"

PRESCRIBER_CLAIMS_BY_DRUG_SQL = """
WITH r AS (SELECT DISTINCT specialty_desc, drug_name, generic_name, total_claim_count, npi, nppes_provider_state
           FROM prescriptions WHERE npi = """ + LOWEST_STATE_NPI_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY total_claim_count DESC, drug_name, specialty_desc) AS INTEGER) AS rank,
       specialty_desc, drug_name, generic_name, total_claim_count FROM r"""


def lowest_npi(claims: DataFrame, state: str = DEFAULT_STATE) -> int | None:
    """The lowest prescriber id of a state."""
    row = claims.where(F.col("nppes_provider_state") == state).agg(F.min("npi")).first()
    return row[0] if row else None


def prescriber_claims_by_drug(claims: DataFrame, npi: int) -> DataFrame:
    """All distinct rows of one prescriber, most claims first."""
    rows = distinct_prescriptions(claims.where(F.col("npi") == npi))
    ranked = rank_few(rows, [F.col("total_claim_count").desc(), F.col("drug_name").asc(),
                             F.col("specialty_desc").asc()], "rank")
    return ranked.select("rank", "specialty_desc", "drug_name", "generic_name", "total_claim_count")


def prescriber_claims_by_drug_job(spark: SparkSession, root: str, npi: int | None = None) -> DataFrame:
    """All distinct rows of one prescriber, most claims first.

    Reads the tables under ``root`` and uses the default parameters.
    """
    claims = read_table(spark, root, "prescriptions")
    return prescriber_claims_by_drug(claims, npi if npi is not None else lowest_npi(claims))


DRUG_COUNT_BOX_STATS_SQL = "WITH " + STATE_RX_SQL + """,
p AS (SELECT npi, specialty_desc, count(*) AS drug_count FROM rx
      WHERE specialty_desc IN ('Cardiology', 'Internal Medicine', 'Psychiatry & Neurology') GROUP BY npi, specialty_desc),
q AS (SELECT specialty_desc, count(*) AS n, quantile_cont(drug_count, 0.25) AS q1,
             quantile_cont(drug_count, 0.5) AS median, quantile_cont(drug_count, 0.75) AS q3 FROM p GROUP BY specialty_desc),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT b.specialty_desc, b.n, b.q1, b.median, b.q3,
       CAST(min(p.drug_count) FILTER (WHERE p.drug_count >= b.lo) AS DOUBLE) AS lower_whisker,
       CAST(max(p.drug_count) FILTER (WHERE p.drug_count <= b.hi) AS DOUBLE) AS upper_whisker,
       count(*) FILTER (WHERE p.drug_count < b.lo OR p.drug_count > b.hi) AS outliers
FROM b JOIN p USING (specialty_desc) GROUP BY b.specialty_desc, b.n, b.q1, b.median, b.q3"""


def drug_count_box_stats(rx: DataFrame, specialties: list[str] | None = None) -> DataFrame:
    """Box-plot statistics of drug rows per prescriber for a few specialties."""
    profile = prescriber_profile(rx).where(F.col("specialty_desc").isin(specialties or BOX_SPECIALTIES))
    return box_stats(profile, ["specialty_desc"], "drug_count")


def drug_count_box_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of drug rows per prescriber for a few specialties.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return drug_count_box_stats(state_claims_from_tables(spark, root))


GENERIC_PRESCRIBER_SUMMARY_SQL = "WITH " + DISTINCT_RX_SQL + """,
g AS (SELECT generic_name, count(DISTINCT npi) AS prescribers, count(DISTINCT drug_name) AS products,
             CAST(sum(total_claim_count) AS BIGINT) AS total_claim_count, sum(total_drug_cost) AS total_drug_cost
      FROM rx GROUP BY generic_name)
SELECT *, CAST(row_number() OVER (ORDER BY total_claim_count DESC, generic_name) AS INTEGER) AS claims_rank FROM g"""


def generic_prescriber_summary(rx: DataFrame) -> DataFrame:
    """Prescribers, products, claims and cost per generic, nationwide, ranked by claims.

    Rows are first reduced per (generic, npi, drug) where they sit (the input
    is partitioned by ``npi``); the distinct counts then come from that small
    table instead of a distinct-aggregate expansion of every row.
    """
    per = rx.groupBy("generic_name", "npi", "drug_name").agg(
        F.sum("total_claim_count").alias("_claims"), F.sum("total_drug_cost").alias("_cost"))
    by_npi = per.groupBy("generic_name", "npi").agg(F.sum("_claims").alias("_claims"), F.sum("_cost").alias("_cost"))
    prescribers = by_npi.groupBy("generic_name").agg(
        F.count(F.lit(1)).alias("prescribers"),
        F.sum("_claims").cast("bigint").alias("total_claim_count"),
        F.sum("_cost").alias("total_drug_cost"))
    products = per.select("generic_name", "drug_name").distinct().groupBy("generic_name").agg(
        F.count(F.lit(1)).alias("products"))
    g = prescribers.join(products, "generic_name")
    ranked = rank_few(g, [F.col("total_claim_count").desc(), F.col("generic_name").asc()], "claims_rank")
    return ranked.select("generic_name", "prescribers", "products", "total_claim_count", "total_drug_cost",
                         "claims_rank")


def generic_prescriber_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Prescribers, products, claims and cost per generic, nationwide, ranked by claims.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return generic_prescriber_summary(all_claims_from_tables(spark, root))


SPECIALTY_GENERIC_MIX_SQL = "WITH " + DISTINCT_RX_SQL + """,
g AS (SELECT specialty_desc, generic_name, CAST(sum(total_claim_count) AS BIGINT) AS claims
      FROM rx GROUP BY specialty_desc, generic_name),
r AS (SELECT specialty_desc,
             CAST(row_number() OVER (PARTITION BY specialty_desc ORDER BY claims DESC, generic_name) AS INTEGER) AS rank,
             generic_name, claims, claims / sum(claims) OVER (PARTITION BY specialty_desc) AS share FROM g)
SELECT * FROM r WHERE rank <= 10"""


def specialty_generic_mix(rx: DataFrame, k: int = 10) -> DataFrame:
    """Each specialty's top ``k`` generics by claims with their share of the specialty's claims."""
    g = rx.groupBy("specialty_desc", "generic_name").agg(F.sum("total_claim_count").cast("bigint").alias("claims"))
    g = g.withColumn("share", F.try_divide(F.col("claims").cast("double"),
                                           F.sum("claims").over(Window.partitionBy("specialty_desc")).cast("double")))
    top = top_k_per_group(g, ["specialty_desc"], [F.col("claims").desc(), F.col("generic_name").asc()], k)
    return top.select("specialty_desc", F.col("rank").cast("int"), "generic_name", "claims", "share")


def specialty_generic_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Each specialty's top ``k`` generics by claims with their share of the specialty's claims.

    Reads the tables under ``root`` and uses the default parameters.
    """
    return specialty_generic_mix(all_claims_unpartitioned(spark, root))
