"""Language identification with a bidirectional gated recurrent network over bytes.

The text is read in windows of bytes, forwards and backwards. Each position
gets a probability per language from both states, and a document gets the mean
over all its positions. The network has one gate per unit, is small enough to
read every byte of a corpus, and is trained here by backpropagation through
time on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS = 64  # bytes in a window
UNDETERMINED = "und"
_LETTER = r"\p{L}"
_AT_ONCE = 4096  # windows computed together


class ByteNetwork:
    """Weights: per direction a gate and a candidate, each from the byte and from the state; then the output."""

    def __init__(self, languages: list[str], units: int = 8, seed: int = 0):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
        self.languages = languages
        self.weights = {
            f"{part}{way}": draw(*shape)
            for way in "fb"
            for part, shape in (
                ("gate_byte_", (256, units)),
                ("gate_state_", (units, units)),
                ("new_byte_", (256, units)),
                ("new_state_", (units, units)),
                ("out_", (units, len(languages))),
            )
        } | {"out_bias": np.zeros(len(languages), np.float32)}

    def _states(self, text: np.ndarray, way: str) -> Iterator[tuple]:
        """``(step, state before, gate, candidate, state after)``; ``text`` is steps x windows."""
        w = self.weights
        gate_byte, gate_state = w[f"gate_byte_{way}"] / 2, w[f"gate_state_{way}"] / 2
        new_byte, new_state = w[f"new_byte_{way}"], w[f"new_state_{way}"]
        state = np.zeros((text.shape[1], gate_state.shape[0]), gate_state.dtype)
        for t in range(len(text)) if way == "f" else range(len(text) - 1, -1, -1):
            gate = gate_byte.take(text[t], 0)
            gate += state @ gate_state
            np.tanh(gate, gate)
            gate += 1
            gate *= 0.5
            new = new_byte.take(text[t], 0)
            new += (gate * state) @ new_state
            np.tanh(new, new)
            after = new - state
            after *= gate
            after += state
            yield t, state, gate, new, after
            state = after

    def positions(self, text: np.ndarray) -> np.ndarray:
        """Language probabilities of each position, steps x windows x languages."""
        scores = np.empty((*text.shape, len(self.languages)), self.weights["out_bias"].dtype)
        for t, *_, state in self._states(text, "f"):
            np.matmul(state, self.weights["out_f"], scores[t])
        for t, *_, state in self._states(text, "b"):
            scores[t] += state @ self.weights["out_b"]
        scores += self.weights["out_bias"]
        np.exp(np.clip(scores, -60, 60, scores), scores)
        scores /= scores @ np.ones((len(self.languages), 1), scores.dtype)
        return scores

    def gradients(self, text: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross entropy over all positions, by backpropagation through time."""
        error = self.positions(text)
        error[:, np.arange(len(label)), label] -= 1
        error /= text.size
        grads = {"out_bias": error.sum((0, 1))}
        for way in "fb":
            w = {k[: -len(way)]: v for k, v in self.weights.items() if k.endswith(f"_{way}")}
            g = {k: np.zeros_like(v) for k, v in w.items()}
            carry = 0.0
            for t, before, gate, new, after in reversed(list(self._states(text, way))):
                g["out_"] += after.T @ error[t]
                back = error[t] @ w["out_"].T + carry
                d_new = back * gate * (1 - new * new)
                through = d_new @ w["new_state_"].T
                d_gate = (back * (new - before) + through * before) * gate * (1 - gate)
                g["new_state_"] += (gate * before).T @ d_new
                g["gate_state_"] += before.T @ d_gate
                np.add.at(g["new_byte_"], text[t], d_new)
                np.add.at(g["gate_byte_"], text[t], d_gate)
                carry = back * (1 - gate) + through * gate + d_gate @ w["gate_state_"].T
            grads |= {f"{k}{way}": v for k, v in g.items()}
        return grads

    def train(self, windows: np.ndarray, labels: np.ndarray, rounds: int = 200, batch: int = 256, seed: int = 0) -> None:
        """Adam over random batches, with every language equally likely in a batch."""
        random = np.random.default_rng(seed)
        share = 1 / np.maximum(np.bincount(labels, minlength=len(self.languages)), 1)[labels]
        order = random.choice(len(labels), rounds * batch, p=share / share.sum())
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for n in range(1, rounds + 1):
            pick = order[(n - 1) * batch : n * batch]
            rate = 0.02 * (1 - n / (rounds + 1))
            for k, g in self.gradients(windows[pick].T.copy(), labels[pick]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= rate * (mean[k] / (1 - 0.9**n)) / (np.sqrt(square[k] / (1 - 0.99**n)) + 1e-8)

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over all positions of each text, none of them empty."""
        windows, sizes = to_windows(texts)
        total = np.zeros((len(windows), len(self.languages)))
        for start in range(0, len(windows), _AT_ONCE):
            part = windows[start : start + _AT_ONCE].T.copy()
            chance = self.positions(part)
            chance *= (part != 0)[:, :, None]
            total[start : start + _AT_ONCE] = chance.sum(0)
        pooled = np.add.reduceat(total, np.cumsum(sizes) - sizes)
        return pooled / pooled.sum(1, keepdims=True)


def to_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of all texts in rows of ``STEPS``, each text filled up with zeros, and the rows of each text."""
    sizes = np.array([-(-len(t) // STEPS) for t in texts], np.int64)
    flat = b"".join(t.ljust(n * STEPS, b"\0") for t, n in zip(texts, sizes.tolist(), strict=True))
    return np.frombuffer(flat, np.uint8).reshape(-1, STEPS), sizes


def _prepared(text: str) -> bytes:
    return text.lower().replace("\0", " ").encode("utf-8", "replace")


def train_network(labelled: DataFrame, per_language: int = 400, windows_per_document: int = 12) -> ByteNetwork | None:
    """Train on ``doc_id, text, lang``: at most ``per_language`` documents of a language, chosen by hash.

    Returns None if there is nothing to learn from.
    """
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    usable = labelled.where("lang IS NOT NULL AND doc_id IS NOT NULL").where(F.col("text").rlike(_LETTER))
    chosen = usable.select("doc_id", "lang").withColumn("turn", turn).where(F.col("turn") <= per_language)
    sample = usable.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").select("text", "lang").toPandas()
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    windows, sizes = to_windows([_prepared(t) for t in sample["text"]])
    labels = np.repeat(sample["lang"].map(languages.index).to_numpy(), sizes)
    place = np.arange(len(labels)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    spread = place % np.repeat(-(-sizes // windows_per_document), sizes) == 0
    network = ByteNetwork(languages)
    network.train(windows[spread], labels[spread])
    return network


def identify_languages(
    docs: DataFrame,
    learn_from: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    with_row: bool = False,
) -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score``.

    The network learns from the rows of ``docs`` where ``learn_from`` is true
    and the language is known; only the text decides a prediction. A text that
    is NULL or has no letters is ``und`` with score 0, as is every text if
    there was nothing to learn from. With ``with_row`` the whole input row is
    added as the struct ``row``.
    """
    labelled = docs.where(learn_from).select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    network = train_network(labelled)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            result = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=range(len(batch)))
            where, texts, size = [], [], 0
            for i, text in enumerate(batch):
                if network and text:
                    where.append(i)
                    texts.append(_prepared(text))
                    size += len(texts[-1])
                if texts and (size > 1 << 20 or i == len(batch) - 1):
                    chance = network.documents(texts)
                    result.loc[where, "lang_pred"] = np.array(network.languages, object)[chance.argmax(1)]
                    result.loc[where, "score"] = chance.max(1)
                    where, texts, size = [], [], 0
            yield result

    predicted = F.pandas_udf(predict, "lang_pred string, score double")(
        F.when(F.col(text_col).rlike(_LETTER), F.col(text_col))
    )
    return docs.select(
        F.col(id_col).alias("doc_id"), predicted.alias("found"), *([F.struct("*").alias("row")] if with_row else [])
    ).select("doc_id", "found.lang_pred", "found.score", *(["row"] if with_row else []))
