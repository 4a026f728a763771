"""Removal of personal data and of the terms that give it away.

Base patterns find addresses, numbers and the like.  Then the corpus itself
tells which ordinary terms reveal them: a term that keeps turning up beside
the same value, in different surroundings, and hardly anywhere else carries
most of the information about that value.  Such terms are removed with it.
Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gbhours.llm.tables import read_table
from gbhours.session import materialize

# The patterns never retry inside a run of their own characters, so the time
# for a text grows with its length only.  Matching starts where the last
# match ended (\G) or where such a run begins.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# Whole chains of 14 to 19 digits, each apart from the last by one blank or hyphen at most.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BASE = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
# What a text must hold for a match, in a form that scans faster.
HINTS = {
    "email": r"@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){13}", "phone": r"\+[0-9]",
}
TERM = "term"
#: Characters of words that can be terms; marks belong to the letters before them.
LETTER = r"\p{L}\p{M}"

CONTEXT_WORDS = 5
#: Share of a value's information that a term must carry to be removed, and
#: the different surroundings that must show it.
DISCLOSURE = 0.9
SURROUNDINGS = 2


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check sum of card numbers: every second digit from the right counts twice, as its digit sum."""
    reverse = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    weighed = F.transform(reverse, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    small = r"^0*(?:[0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"
    n_digits = F.length(_digits(value))
    return (
        F.when(kind == "ip", F.forall(F.split(value, r"\."), lambda part: part.rlike(small)))
        .when(kind == "card", passes_luhn(_digits(value)))
        .when(kind == "phone", n_digits.between(10, 15))
        .otherwise(True)
    )


def _near(before: Column, after: Column) -> Column:
    """The nearest words on both sides of a match."""
    words = [F.slice(F.split(side, r"\s+", CONTEXT_WORDS + 1), 1, CONTEXT_WORDS) for side in (F.reverse(before), after)]
    return F.concat(F.transform(words[0], F.reverse), words[1])


def _matches(text: Column, pattern: Column, kind: Column, hint: Column) -> Column:
    """Array of each match, the characters since the last one, and the words near it (up to the next match).

    Only these few words of a text go on to later steps, never the text.
    """
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    return F.when(
        F.regexp(text, hint),
        F.transform(
            F.arrays_zip(values.alias("value"), gaps.alias("gap"), F.slice(gaps, 2, F.greatest(F.size(values), F.lit(0))).alias("next")),
            lambda m: F.struct(
                kind.alias("kind"), m["value"].alias("value"), F.length(m["gap"]).alias("gap"),
                _near(m["gap"], F.coalesce(m["next"], F.lit(""))).alias("near"),
            ),
        ),
    )


def _located(matches: DataFrame) -> DataFrame:
    """Adds start and stop (characters, stop exclusive) from the lengths of gaps and values before."""
    before = Window.partitionBy("doc_id", "version", "kind", "source").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.col("gap") + F.length("value")).over(before)
    return matches.where("value IS NOT NULL").withColumn("stop", stop).withColumn("start", F.col("stop") - F.length("value"))


def base_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, version, kind, value, start, stop, near) of every valid base match."""
    text = F.col("text")
    found = F.concat(*[F.coalesce(_matches(text, F.lit(p), F.lit(k), F.lit(HINTS[k])), F.array()) for k, p in BASE.items()])
    matches = documents.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(found).alias("at", "m"))
    placed = _located(matches.select("doc_id", "version", "at", F.lit("").alias("source"), "m.*").distinct())
    return placed.where(_valid(F.col("kind"), F.col("value"))).drop("at", "source", "gap")


def revealing_terms(documents: DataFrame, spans: DataFrame, disclosure: float, surroundings: int) -> DataFrame:
    """(value, term): terms that carry at least ``disclosure`` of the information about a value.

    With N distinct texts, of which n_v hold a value, n_t a term, and n_vt
    the term beside the value, the share of the value's information
    log(N / n_v) that the term gives is 1 - log(n_t / n_vt) / log(N / n_v).
    Copies of a text count once everywhere.  Only terms that stand beside the
    value in several different surroundings count, so a repeated passage
    alone is no evidence.
    """
    def words(text: Column) -> Column:
        return F.array_distinct(F.filter(F.split(text, f"[^{LETTER}]+"), lambda word: F.length(word) >= 4))

    contexts = spans.select("value", "version", "near", F.xxhash64("near").alias("around")).distinct()
    seen = contexts.groupBy("value").agg(
        F.count_distinct("version").alias("n_v"), F.count_distinct("around").alias("n_around")
    ).where(F.col("n_around") >= surroundings)
    pairs = (
        contexts.join(seen, "value")
        .select("value", "n_v", "version", "around", F.explode(words(F.array_join("near", " "))).alias("term"))
        .groupBy("value", "n_v", "term").agg(F.count_distinct("version").alias("n_vt"), F.count_distinct("around").alias("n_around"))
        .where(F.col("n_around") >= surroundings)
    )
    distinct = documents.where("text IS NOT NULL").select("text").distinct()
    texts = documents.agg(F.count_distinct(F.xxhash64("text")).alias("n"))
    held = distinct.select(F.explode(words(F.col("text"))).alias("term"))
    # Counted before the join: each task sends a word once, however many texts hold it.
    spread = held.groupBy("term").agg(F.count("*").alias("n_t"))
    given = 1 - F.log(F.greatest(F.col("n_t") / F.col("n_vt"), F.lit(1.0))) / F.log(F.col("n") / F.col("n_v"))
    known = pairs.join(spread, "term").crossJoin(F.broadcast(texts)).where("n > n_v")
    return known.where(given >= disclosure).select("value", "term")


def term_spans(documents: DataFrame, spans: DataFrame, terms: DataFrame) -> DataFrame:
    """Where the revealing terms of a document's own values stand in it."""
    # Spark knows the size of a stored table, and spares the texts a shuffle if it is small.
    wanted = materialize(spans.join(terms, "value").select("doc_id", "version", "term").distinct(), "revealing-terms")
    texts = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
    pattern = F.concat(F.lit(f"(?<![{LETTER}])"), F.col("term"), F.lit(f"(?![{LETTER}])"))
    found = wanted.join(texts, ["doc_id", "version"]).select(
        "doc_id", "version", F.col("term").alias("source"), F.posexplode(_matches(F.col("text"), pattern, F.lit(TERM), pattern)).alias("at", "m")
    )
    return _located(found.select("doc_id", "version", "source", "at", "m.*").distinct()).select(
        "doc_id", "version", "kind", "start", "stop"
    )


def find_personal_data(
    documents: DataFrame, disclosure: float = DISCLOSURE, surroundings: int = SURROUNDINGS
) -> DataFrame:
    """(doc_id, version, kind, start, stop) of all personal data and revealing terms.

    ``version`` is the hash of the text, so rows that share a doc_id but not
    the text keep their own spans.  Null and empty texts have none; repeated
    rows repeat no span.
    """
    # The patterns run once; four later steps read their few matches.
    base = materialize(base_spans(documents), "personal-data").distinct()
    terms = revealing_terms(documents, base, disclosure, surroundings)
    found = base.select("doc_id", "version", "kind", "start", "stop")
    return found.unionByName(term_spans(documents, base, terms)).distinct()


def redact(documents: DataFrame, **limits) -> DataFrame:
    """The documents with each span replaced by its kind in brackets; overlapping spans become one.

    All rows and columns stay; ``n_chars``, where present, is the new length.
    """
    spans = find_personal_data(documents, **limits)
    order = Window.partitionBy("doc_id", "version").orderBy("start", F.desc("stop"))
    reach = F.coalesce(F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = spans.withColumn("reach", reach).where("stop > reach")
    cuts = cut.groupBy("doc_id", "version").agg(
        F.array_sort(F.collect_list(F.struct("start", "stop", "reach", "kind"))).alias("cuts")
    )
    marked = F.transform(
        "cuts",
        lambda c: F.when(c["start"] >= c["reach"], F.concat(
            F.substring("text", c["reach"].cast("int") + 1, (c["start"] - c["reach"]).cast("int")), F.lit("["), F.upper(c["kind"]), F.lit("]")
        )).otherwise(""),
    )
    rest = F.substring("text", F.element_at("cuts", -1)["stop"].cast("int") + 1, F.length("text"))
    keyed = documents.withColumn("version", F.xxhash64("text"))
    joined = keyed.join(cuts, ["doc_id", "version"], "left")
    text = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.concat(F.array_join(marked, ""), rest))
    clean = joined.withColumn("text", text)
    if "n_chars" in documents.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("cuts").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(documents.schema["n_chars"].dataType)))
    return clean.select(documents.columns)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    documents = read_table(spark, folder, "documents")
    kinds = [*BASE, TERM]
    spans = find_personal_data(documents)
    rank = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    listed = spans.groupBy("doc_id", "version").agg(
        F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "stop", "kind"))).alias("spans")
    )
    ids = documents.select("doc_id", F.xxhash64("text").alias("version")).distinct()

    every = F.coalesce("spans", F.array())

    def joined(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(every, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in kinds]
    return ids.join(listed, ["doc_id", "version"], "left").select(
        "doc_id", *counts[:-1], F.sha2(joined(F.filter(every, lambda s: s["kind"] != TERM)), 256).alias("base_sha256"),
        joined(every).alias("spans"), counts[-1],
    )
