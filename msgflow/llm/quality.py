"""Text quality learnt from weak labels.

Simple labelers vote on each document: does it repeat itself, shout, consist of
symbols, or read like sentences? They overlap and err. Expectation maximisation
over the counts of all vote combinations estimates how accurate each is, and
the resulting probabilities train a linear scorer on hashed byte trigrams,
which also judges what no labeler looks at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.llm.weak_labels import labeler_posteriors

_BUCKETS = 1 << 12
_FEW = 20  # words; shorter texts say little about repetition


def votes(text: str) -> str:
    """One character per labeler: 1 good, 0 bad, - no opinion."""
    words, lines = text.split(), text.splitlines()
    if not words:
        return "0-----"
    letters = sum(map(len, words))
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(data, minlength=256)
    upper, lower = int(kinds[65:91].sum()), int(kinds[97:123].sum() + kinds[128:].sum())
    symbols = int(kinds[33:44].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum())
    enough = len(words) >= _FEW
    say = lambda good, known=True: "-" if not known else "1" if good else "0"
    return "".join(
        [
            say(upper + lower > 0.6 * letters),
            say(symbols < 0.06 * letters),
            say(upper < 0.2 * (upper + lower), enough),
            say(len(set(words)) > 0.45 * min(len(words), 1000), enough),
            say(len(set(lines)) > 0.7 * len(lines), len(lines) > 3),
            say(3 <= letters / len(words) <= 10, enough),
        ]
    )


def traits(text: str) -> np.ndarray:
    """Hashed trigram frequencies of the whole text, scaled to length one."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(_BUCKETS, np.float32)
    code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(20)
    count = np.sqrt(np.bincount(code, minlength=_BUCKETS)).astype(np.float32)
    return count / np.linalg.norm(count)


def train_scorer(features: np.ndarray, truth: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weights of a logistic model by gradient descent with momentum; the last is the constant."""
    weights, speed = np.zeros(features.shape[1] + 1, np.float32), np.float32(0)
    truth = truth.astype(np.float32)
    good = np.clip(truth.mean(), 0.05, 0.95)
    weight = np.where(truth >= 0.5, 0.5 / good, 0.5 / (1 - good)).astype(np.float32)  # both classes count alike
    for _ in range(rounds):
        error = weight * (truth - 1 / (1 + np.exp(-(features @ weights[:-1] + weights[-1]))))
        slope = np.append(error @ features, error.sum()) / len(truth)
        speed = np.float32(0.9) * speed + np.float32(2) * (slope - np.float32(1e-5) * weights)
        weights = weights + speed
    return weights


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_rows: int = 4000) -> DataFrame:
    """One row per document: ``doc_id, score, good, votes``.

    ``score`` is the scorer's probability of good text and ``good`` whether it
    is at least one half. Vote counts cover all documents; the scorer is
    trained on at most ``training_rows`` of them, chosen by hash. NULL and
    blank texts score 0. Repeated rows are scored repeatedly, and an empty
    table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counted = batch["text"].map(votes).value_counts()
            yield pd.DataFrame({"votes": counted.index, "n": counted.to_numpy()})

    counts = rows.select("text").mapInPandas(vote, "votes string, n long").groupBy("votes").agg(F.sum("n").alias("n")).toPandas()
    belief = labeler_posteriors(counts, separate_faults=True)
    chosen = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows).distinct()
    sample = rows.join(F.broadcast(chosen), "doc_id").select("text").toPandas()["text"]
    truth = np.array([belief[votes(t)] for t in sample])
    weights = train_scorer(np.stack([traits(t) for t in sample]), truth) if len(sample) else np.zeros(_BUCKETS + 1, np.float32)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            value = np.array([traits(t) @ weights[:-1] + weights[-1] for t in batch["text"]], float)
            value = np.where(batch["text"].str.strip() == "", 0.0, 1 / (1 + np.exp(-value)))
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "score": value, "good": value >= 0.5, "votes": batch["text"].map(votes)}
            )

    return rows.mapInPandas(score, f"doc_id {id_type}, score double, good boolean, votes string")
