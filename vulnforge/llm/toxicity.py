"""Find toxic passages as the best-scoring runs of words and turn them into a calibrated score.

A model is fitted on at most ``MOST_LABELLED`` labelled documents of each
class, the first ones by a hash of doc_id.  Each counts for as many labelled
documents of its class as it stands for, so scores do not depend on how many
there are.  Words are known by their first
letters (``STEM_LENGTHS``).  A stem's weight is its log-odds between toxic
and other documents under a Dirichlet prior that follows the frequencies in
both together.  Only stems are kept whose surplus in toxic documents is
larger than chance would give any of all stems; every other word costs
``GAP``.

Every maximal scoring run of words is found in one pass.  Runs of chance get
rarer exponentially with their score: a text of n words has about
n * exp(-decay * score) of them, which gives each run its evidence.  A
logistic curve fitted on the same labelled documents maps the evidence to a
score between 0 and 1.

A missing text counts as empty and gets the score of no evidence.  Without
labels of both classes every score is 0.  Repeated rows give repeated
results; only the text enters a score.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnforge.llm.texts import map_texts, read_table, text_udf
from vulnforge.operators.joins import checked_side, materialize

MOST_LABELLED = 10_000
STEM_LENGTHS = (6, 5, 4)
PRIOR_COUNT = 500.0
LEAST_WEIGHT = 1.5
GAP = 0.2
FOLDS = 5
_WORD = re.compile(r"[^\W\d_]+")
PASSAGES = "array<struct<start: int, end: int, score: double>>"


def held_out(doc_id: str = "doc_id"):
    """Documents that never train a model: every fifth by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0


def stems_of(text: str) -> list[str]:
    return list({word[:k] for word in set(_WORD.findall(text.lower())) for k in STEM_LENGTHS})


@dataclass
class Model:
    """Stem weights, the decay of chance runs and the logistic curve of the evidence."""

    weights: dict[str, float]
    decay: float = 1.0
    slope: float = 0.0
    offset: float = -math.inf

    def runs(self, text: str) -> tuple[list[tuple[int, int, float]], int]:
        """(first word, word after the last, score) of every maximal scoring run, and the number of words."""
        words = _WORD.findall(text.lower())
        longest, *shorter = STEM_LENGTHS
        get, weights = self.weights.get, self.weights
        hits = [(i, w) for i, w in enumerate(words) if w[: STEM_LENGTHS[-1]] in weights or w[:longest] in weights or w[: shorter[0]] in weights]
        scored = [(i, next(s for k in STEM_LENGTHS if (s := get(w[:k])) is not None)) for i, w in hits]
        return scoring_runs(scored), len(words)

    def evidence(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        runs, n = self.runs(text)
        chance = math.log(max(n, 1))
        strong = [(a, b, s) for a, b, s in runs if self.decay * s > chance]
        best = max((self.decay * s - chance for _, _, s in runs), default=-chance if n else 0.0)
        return (sum(self.decay * s - chance for _, _, s in strong) if strong else min(best, 0.0)), strong

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        found, passages = self.evidence(text)
        x = self.slope * found + self.offset
        return (1 / (1 + math.exp(-x)) if x > -700 else 0.0), passages


def scoring_runs(hits: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring runs of (place, positive score) hits; words between hits cost ``GAP`` each.

    Each kept run remembers the nearest earlier run that began at a lower
    running total, so the search back never visits a run twice.
    """
    runs: list[tuple[float, float, int, int, int]] = []
    total, free = 0.0, 0
    for place, score in hits:
        total -= GAP * (place - free)
        low, first = total, place
        total += score
        free = place + 1
        while True:
            k = len(runs) - 1
            while k >= 0 and runs[k][0] >= low:
                k = runs[k][4]
            if k < 0 or runs[k][1] >= total:
                runs.append((low, total, first, free, k))
                break
            low, first = runs[k][0], runs[k][2]
            del runs[k:]
    return [(first, end, high - low) for low, high, first, end, _ in runs]


def chance_decay(weights: list[float], shares: list[float]) -> float:
    """The decay d at which chance words, by their shares in clean text, satisfy sum(share * exp(d * weight)) = 1."""
    rest = 1 - sum(shares)
    low, high = 0.0, 20.0
    for _ in range(60):
        d = (low + high) / 2
        total = rest * math.exp(-GAP * d) + sum(p * math.exp(d * w) for w, p in zip(weights, shares, strict=True))
        low, high = (d, high) if total < 1 else (low, d)
    return low


def logistic_fit(x: np.ndarray, y: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(y = 1 | x), by Newton steps with a weak pull towards zero; a row stands for ``counts`` rows."""
    x = np.clip(x, -50, 50)
    beta, design = np.zeros(2), np.column_stack([x, np.ones(len(x))])

    def loss(at: np.ndarray) -> float:
        z = design @ at
        return float(counts @ (np.logaddexp(0, z) - y * z)) + 5e-4 * float(at @ at)

    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        w = counts * p * (1 - p)
        step = np.linalg.solve(design.T @ (design * w[:, None]) + 1e-3 * np.eye(2), design.T @ (counts * (y - p)) - 1e-3 * beta)
        # A full step can overshoot where the curve is flat.
        while np.abs(step).max() >= 1e-6 and loss(beta + step) > loss(beta):
            step = step / 2
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on labelled documents that are not held out."""
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic")).filter(
        F.col("toxic").isin(0, 1) & F.col("labelled_id").isNotNull() & ~held_out("labelled_id")).distinct()
    sizes = dict(known.groupBy("toxic").count().collect())
    good_for, bad_for = (max(1.0, sizes.get(k, 0) / MOST_LABELLED) for k in (0, 1))
    order = [F.xxhash64("labelled_id"), "labelled_id"]
    picked = [known.filter(F.col("toxic") == k).orderBy(*order).limit(MOST_LABELLED) for k in (0, 1)]
    sample, fits = checked_side(picked[0].unionByName(picked[1]))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample) if fits else sample, F.col("doc_id") == F.col("labelled_id"))
    # The class travels in the key, so that only id and text go through Python.
    coded = rows.select((F.col("doc_id") * 2 + F.col("toxic")).alias("doc_id"), "text")
    stems = map_texts(coded, "doc_id", "text", lambda t: (stems_of(t),), "stems array<string>")
    is_toxic = F.pmod("doc_id", F.lit(2)) == 1
    counts = materialize(stems.select(is_toxic.alias("toxic"), F.explode("stems").alias("stem")).groupBy("stem").agg(
        F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")))
    sums = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count(F.lit(1)).alias("stems")).first()
    if not sums["bad"] or not sums["good"]:
        return Model({})
    both = F.col("bad") + F.col("good")
    share = sums["bad"] / (sums["bad"] + sums["good"])
    prior = F.lit(PRIOR_COUNT / (bad_for * sums["bad"] + good_for * sums["good"])) * (bad_for * F.col("bad") + good_for * F.col("good"))
    bad, good = F.col("bad") + prior, F.col("good") + prior
    weight = F.log(bad / (F.lit(sums["bad"] + PRIOR_COUNT) - bad)) - F.log(good / (F.lit(sums["good"] + PRIOR_COUNT) - good))
    # Log-likelihood gain of the stem's own split over the split of all stems.
    surplus = F.col("bad") * F.log(F.col("bad") / both / share) + F.when(
        F.col("good") > 0, F.col("good") * F.log(F.col("good") / both / (1 - share))).otherwise(0.0)
    clear = counts.filter("bad > 0").select("stem", "good", weight.alias("weight"), surplus.alias("surplus")).filter(
        (F.col("weight") >= LEAST_WEIGHT) & (F.col("surplus") >= math.log(sums["stems"]))).collect()
    model = Model({r["stem"]: r["weight"] for r in clear})
    shares = [(r["good"] + 0.5) / (sums["good"] + PRIOR_COUNT) for r in clear]
    model.decay = chance_decay([r["weight"] for r in clear], shares)
    seen = map_texts(coded, "doc_id", "text", lambda t: (model.evidence(t)[0],), "evidence double").select(
        "evidence", is_toxic.cast("double").alias("bad")).toPandas()
    is_bad = seen["bad"].to_numpy()
    model.slope, model.offset = logistic_fit(seen["evidence"].to_numpy(), is_bad, np.where(is_bad == 1, bad_for, good_for))
    return model


def toxic_passages(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score and the significant toxic passages (in words) of every document."""
    return map_texts(docs, "doc_id", "text", model.score, f"score double, passages {PASSAGES}")


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The documents scored under 0.5, with all their columns."""
    fine = text_udf(docs, lambda t: model.score(t)[0] < 0.5, "boolean")
    return docs.filter(fine(docs["text"]))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and verdict for every document."""
    docs = read_table(spark, tables_dir, "documents")
    scored = toxic_passages(docs, fit(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
