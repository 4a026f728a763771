"""Toxicity scores that do not depend on which group of people a text mentions.

A logistic model over the distinct words of a text is fitted to labelled
texts.  Each labelled text that mentions a group is paired with copies that
mention another group instead; score differences within these pairs are
penalised.  So neutral mentions do not raise a score, even if the labelled
insults often stand beside some groups.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gbhours.llm.tables import read_table
from gbhours.session import Scratch, share_package

#: Labelled texts that the model is fitted to, at most, and words that it weighs.
SAMPLE, VOCABULARY = 30_000, 400
RIDGE, FAIRNESS, TOXIC_SCORE = 0.05, 100.0, 0.7
#: Inflected and compound words share their first letters, which are weighed like words.
STEMS = (4, 5)
WORD = re.compile(r"\w+")
# Terms for groups of people; within a line they can stand for each other.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic", "protestant"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics", "protestants"),
    ("black", "white", "asian", "african", "latino", "hispanic", "arab", "european", "american", "mexican", "chinese", "indian"),
    ("gay", "lesbian", "bisexual", "transgender", "queer", "heterosexual", "straight"),
    ("woman", "man"), ("women", "men"), ("female", "male"), ("girl", "boy"), ("girls", "boys"),
    ("immigrant", "refugee", "foreigner", "citizen"), ("immigrants", "refugees", "foreigners", "citizens"),
    ("old", "young", "elderly", "teenage"), ("blind", "deaf", "disabled"),
)

GROUPS = frozenset(term for line in IDENTITY_TERMS for term in line)


@dataclass(frozen=True)
class Classifier:
    """Weights of words and stems ("abcd*") that a text holds at least once, and the score's offset."""

    weights: dict[str, float]
    offset: float

    def score(self, text: str | None) -> float:
        words = set(WORD.findall((text or "").lower()))
        found = self.weights.keys() & words
        words -= GROUPS  # their stems would bring the group back in
        for size in STEMS:
            found |= self.weights.keys() & {f"{stem}*" for stem in {word[:size] for word in words if len(word) > size}}
        logit = self.offset + sum(self.weights[word] for word in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(logit, -700, 700))))


def swap_penalty(texts: np.ndarray, lines: list[list[int]]) -> np.ndarray:
    """The matrix P for which w'Pw is the mean squared score change over all counterfactuals.

    In a counterfactual, a term that the text holds gives way to one of its
    line (columns of ``texts``) that it lacks.  Equal swaps differ only in
    number, so each two terms are counted, never listed.
    """
    penalty, n = np.zeros((texts.shape[1], texts.shape[1])), 0.0
    for line in lines:
        held = texts[:, line].astype(np.float64)
        swaps = held.T @ (1 - held)
        both = swaps + swaps.T
        penalty[np.ix_(line, line)] += np.diag(both.sum(axis=0)) - both
        n += swaps.sum()
    return penalty / max(1.0, n)


def _fit(texts: np.ndarray, labels: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps, with ``swap_penalty``; last weight: the offset."""
    x = np.column_stack([texts, np.ones(len(texts))])
    keep = np.eye(x.shape[1]) * RIDGE
    keep[-1, -1] = 1e-6
    keep[:-1, :-1] += FAIRNESS * penalty * len(texts) ** 0.5
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, x.T @ (p - labels) + keep @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(labelled: DataFrame) -> Classifier:
    """Fits a classifier to at most ``SAMPLE`` rows of (text, toxic), which the caller draws.

    The words weighed are those that differ most in frequency between the
    labels, and all group terms.  Rows without a label are skipped; without
    any labelled row every text scores 0.5.
    """
    scratch = Scratch(labelled.sparkSession, "toxicity")
    words = F.array_distinct(F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"(?U)\W+"), ""))

    def stems(size: int) -> Column:
        longer = F.filter("words", lambda word: (F.length(word) > size) & ~word.isin(*GROUPS))
        return F.transform(longer, lambda word: F.concat(F.substring(word, 1, size), F.lit("*")))

    known = labelled.where("toxic IS NOT NULL").select(words.alias("words"), "toxic")
    features = F.array_distinct(F.concat("words", *map(stems, STEMS)))
    rows = scratch.store(known.select(features.alias("words"), "toxic"))
    n, n_toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n:
        return Classifier({}, 0.0)
    counts = rows.select(F.explode("words").alias("word"), "toxic").groupBy("word").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("hits")
    )
    # Standardised difference between the hits of a word and those expected from its frequency.
    share = n_toxic / n
    gap = F.abs(F.col("hits") - F.col("n") * share) / F.sqrt(F.col("n") * F.lit(share * (1 - share)) + 1)
    top = counts.where("n >= 5").orderBy(F.desc(gap), "word").limit(VOCABULARY).collect()
    groups = [[term for term in line] for line in IDENTITY_TERMS]
    words = list(dict.fromkeys([*(r["word"] for r in top), *(term for line in groups for term in line)]))
    place = {word: k for k, word in enumerate(words)}

    chosen = F.array_intersect("words", F.array(*map(F.lit, words)))
    held = rows.select(chosen.alias("words"), "toxic").toPandas()
    scratch.drop(rows)
    texts = np.zeros((len(held), len(words)), np.float32)
    for k, present in enumerate(held["words"]):
        texts[k, [place[word] for word in present]] = 1
    penalty = swap_penalty(texts, [[place[term] for term in line] for line in groups])
    # Terms that no labelled text mentions keep weight zero by the ridge.
    found = _fit(texts, held["toxic"].to_numpy(float), penalty)
    return Classifier({word: float(w) for word, w in zip(words, found) if w}, float(found[-1]))


def score(documents: DataFrame, model: Classifier) -> DataFrame:
    """Adds ``score`` (0 to 1) from the whole text; null and empty texts get the model's base score."""
    share_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype("float64")

    return documents.withColumn("score", scored("text"))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by a check sum of their id; their labels are never learnt."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def labelled_sample(documents: DataFrame, labels: DataFrame, size: int = SAMPLE) -> DataFrame:
    """(text, toxic) of up to ``size`` labelled documents, in an order that ids alone decide."""
    known = labels.where("toxic IS NOT NULL").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``TOXIC_SCORE``, with all their columns."""
    model = train(labelled_sample(documents, labels))
    return score(documents, model).where(F.col("score") < TOXIC_SCORE).select(documents.columns)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    documents = read_table(spark, folder, "documents")
    model = train(labelled_sample(documents, read_table(spark, folder, "labels")))
    return score(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        F.when(F.col("score") >= TOXIC_SCORE, 1).otherwise(0).alias("predicted"),
    )
