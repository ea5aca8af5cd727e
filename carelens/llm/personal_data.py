r"""Finding personal data: patterns for well-formed identifiers, and learnt contexts for the others.

Mail and network addresses, card numbers and international phone numbers have fixed forms.
They are seeds: the words around them ("call me at ...") become contexts.  A context is
reliable if much of what looks like an identifier there is known to be one.  Identifiers that
have no such form, like a local phone number, are known as far as the most reliable of their
contexts is.  Both scores depend on each other, so they are computed in turn a few times.
What scores high enough is personal data of the kind that its contexts ask for, wherever it stands.

All of it runs in built-in functions.  The patterns use possessive quantifiers and look behind their
start, so that long runs of letters or digits are read only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.common import stored
from carelens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Anything else that may be an identifier: up to four letters and then digits, in groups or not.
LOOSE = r"(?<![A-Za-z0-9_@.+/-])[+(]?[A-Za-z]{0,4}+[0-9](?:[ ().-]{0,2}+[0-9]){5,}+(?![A-Za-z0-9_@/])"
MOST_DIGITS = 20
#: How far contexts reach, in characters.
REACH = 40
#: A context needs this many different seeds, and this share of what stands there must be known.
MIN_SEEDS, MIN_SCORE = 5, 0.3
PASSES = 3

MENTION = "array<struct<kind:string,start:int,end:int,value:string,contexts:array<string>>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    """What the pattern of ``kind`` can't check."""
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|\z)){4}")
    length = F.char_length(_digits(value))
    if kind == "card":
        # longer numbers are no cards, and are not checked at all
        return (length <= 19) & F.call_function("luhn_check", F.substring(_digits(value), 1, 19))
    return length.between(8, 15) if kind == "phone" else F.lit(True)


def _contexts(before: Column, after: Column) -> Column:
    """The two words before a mention, and the word before it with the word after it; digits count as equal."""
    plain = lambda words: F.regexp_replace(F.lower(words), "[0-9]", "0")
    left, right = plain(F.right(before, F.lit(REACH))), plain(F.left(after, F.lit(REACH)))
    two = F.regexp_extract(left, r"(\S+\s+\S+)\s*\z", 1)
    one, following = F.regexp_extract(left, r"(\S+)\s*\z", 1), F.regexp_extract(right, r"^\s*(\S+)", 1)
    both = F.when((one != "") & (following != ""), F.concat_ws(" _ ", one, following))
    return F.filter(F.array(F.when(two != "", two), both), lambda c: c.isNotNull())


def find_matches(text: Column, pattern: str, kind: str | None) -> Column:
    """All matches of ``pattern`` in ``text`` with their place, in code points, and their contexts."""
    values, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    parts = F.arrays_zip(values.alias("value"), between.alias("before"), F.slice(between, 2, F.size(between)).alias("after"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(MENTION).alias("found"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.char_length(part["before"])
        end = begin + F.char_length(part["value"])
        mention = F.struct(F.lit(kind).cast("string").alias("kind"), begin.alias("start"), end.alias("end"), part["value"].alias("value"),
                           _contexts(part["before"], part["after"]).alias("contexts"))
        return F.struct(end.alias("at"), F.array_append(state["found"], mention).alias("found"))

    found = F.aggregate(F.slice(parts, 1, F.size(values)), start, add)["found"]
    return F.when(F.size(values) > 0, found).otherwise(F.array().cast(MENTION))


def find_mentions(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``known``, well-formed identifiers, and ``others``, what may be identifiers and overlaps none of them."""
    known = lambda kind: F.filter(find_matches(F.col("text"), PATTERNS[kind], kind), lambda m: _valid(kind, m["value"]))
    others = F.filter(find_matches(F.col("text"), LOOSE, None), lambda m: F.char_length(_digits(m["value"])) <= MOST_DIGITS)
    found = texts.select(*(c for c in texts.columns if c != "text"), F.concat(*map(known, KINDS)).alias("known"), others.alias("others"))
    apart = lambda m: ~F.exists("known", lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))
    return found.withColumn("others", F.filter("others", apart))


def score_identifiers(mentions: DataFrame) -> DataFrame:
    """``identifier``, ``kind`` and ``score`` of those in ``others`` that their contexts make known."""
    name = F.regexp_replace(F.lower("m.value"), "[^a-z0-9]", "").alias("identifier")
    every = mentions.select(F.explode(F.concat("known", "others")).alias("m")).select(
        name, F.col("m.kind").alias("seed"), F.explode("m.contexts").alias("context"))
    pairs = every.groupBy("context", "identifier").agg(F.min("seed").alias("seed"))
    enough = pairs.groupBy("context").agg(F.count("seed").alias("seeds")).filter(F.col("seeds") >= MIN_SEEDS).select("context")
    pairs = stored(pairs.join(enough, "context"), "contexts")
    scores = None
    for _ in range(PASSES):
        known = pairs.withColumns({"kind": F.col("seed"), "score": F.when(F.col("seed").isNotNull(), 1.0)})
        if scores is not None:
            found = scores.select("identifier", F.col("kind").alias("found_kind"), F.col("score").alias("found_score"))
            known = known.join(found, "identifier", "left").withColumns(
                {"kind": F.coalesce("kind", "found_kind"), "score": F.coalesce("score", "found_score")})
        total = F.count("*")
        asks = [F.struct((F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)) / total).alias("score"), F.lit(k).alias("kind")) for k in KINDS]
        contexts = known.groupBy("context").agg(F.greatest(*asks).alias("best")).filter(F.col("best.score") >= MIN_SCORE)
        scores = stored(pairs.filter("seed IS NULL").join(contexts, "context").groupBy("identifier").agg(F.max("best").alias("best"))
                        .select("identifier", "best.*"), "scores")
    return scores


def find_personal_data(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: ``key``, and the personal data in its text as ``known`` and ``learnt`` spans.

    Each span has its ``kind``, ``start`` and ``end`` (exclusive, in code points) and the ``value`` found.
    ``known`` ones have the form of their kind; ``learnt`` ones stand in contexts of such, or
    are the same as one that does.  Null texts count as empty; rows with equal key and text
    get the same spans.
    """
    texts = df.select(F.xxhash64(key, text).alias("row"), F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    mentions = stored(find_mentions(texts), "mentions")
    name = F.regexp_replace(F.lower("m.value"), "[^a-z0-9]", "").alias("identifier")
    others = mentions.filter(F.size("others") > 0).select("row", F.explode("others").alias("m")).select("row", "m", name)
    span = lambda m, kind: F.struct(kind.alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"))
    learnt = (others.join(score_identifiers(mentions), "identifier").groupBy("row")
              .agg(F.collect_set(span(F.col("m"), F.col("kind"))).alias("learnt")))
    known = F.transform("known", lambda m: span(m, m["kind"]))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return mentions.join(learnt, "row", "left").select(F.col("id").alias(key), known.alias("known"), F.coalesce("learnt", none).alias("learnt"))


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` and so on, by kind as in ``KINDS`` and then start."""
    order = F.transform(spans, lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"], s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(order), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(span_list(F.col("known")), 256).alias("base_sha256"),
                        span_list(F.concat("known", "learnt")).alias("spans"), F.size("learnt").cast("long").alias("n_learnt"))
