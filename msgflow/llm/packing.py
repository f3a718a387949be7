"""Pack tokenised documents into training sequences of equal attention cost.

Attention work is linear plus quadratic in the length of a document piece, so
equally full sequences can still differ much. Pieces are placed from the
longest to the shortest, each into the cheapest sequence that has room for it;
a piece that fits nowhere is cut. Each task packs its own rows, so no row is
shuffled, and what does not fill a sequence moves on to the task's next group.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.llm.encoding import word_encoder

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def balance(lengths: np.ndarray, capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int]]:
    """Fill ``sum(lengths) // capacity`` sequences completely; lengths are at most ``capacity``.

    Returns ``(piece, start, length, sequence)`` in order of placement. What is
    left over has sequence -1.
    """
    count = int(lengths.sum()) // capacity
    room = np.full(count, capacity, np.int64)
    cost = np.zeros(count)
    placed = []
    for piece in np.argsort(-lengths, kind="stable"):
        start, length = 0, int(lengths[piece])
        while length:
            fits = np.where(room >= length, cost, np.inf)
            k = int(fits.argmin()) if count else -1
            take = length
            if k < 0 or fits[k] == np.inf:
                k = int(room.argmax()) if count and room.any() else -1
                take = min(length, int(room[k])) if k >= 0 else length
            placed.append((int(piece), start, take, k))
            if k >= 0:
                room[k] -= take
                cost[k] += linear * take + quadratic * take * take
            start, length = start + take, length - take
    return placed


def _rows(pieces: list[tuple], first_sequence: int) -> pd.DataFrame:
    """Output rows for ``(doc_id, start, ids, doc_tokens, sequence)`` with offsets within each sequence."""
    used: dict[int, int] = {}
    out = []
    for doc_id, start, ids, doc_tokens, sequence in pieces:
        offset = used.get(sequence, 0)
        used[sequence] = offset + len(ids)
        out.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), doc_tokens, first_sequence + sequence, offset))
    names = [c.split()[0] for c in PIECES.split(", ")]
    return pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    linear: float = 1.0,
    quadratic: float = 1 / 2048,
    group_tokens: int = 1_000_000,
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    A document is the ids of its whole text (NULL: empty) and ``end_id``; each
    id lies in exactly one piece, ``start`` ids into its document and
    ``offset`` ids into its sequence. ``ids`` holds little-endian unsigned
    32-bit numbers. Every sequence holds ``capacity`` ids but the last of each
    task. A document longer than a sequence fills whole sequences first. Rows
    without an identifier or repeated rows are packed as documents of their
    own; an empty table gives an empty result. ``tokenizer_path`` defaults to
    the word tokenizer in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(path)
        next_sequence = TaskContext.get().partitionId() << 36
        waiting: list[tuple] = []  # (doc_id, start, ids, doc_tokens), none longer than a sequence
        tokens = 0

        def flush(last: bool) -> pd.DataFrame:
            nonlocal waiting, tokens, next_sequence
            lengths = np.array([len(w[2]) for w in waiting], np.int64)
            placed, rest = [], []
            for piece, start, length, sequence in balance(lengths, capacity, linear, quadratic):
                doc_id, begin, ids, doc_tokens = waiting[piece]
                part = (doc_id, begin + start, ids[start : start + length], doc_tokens)
                (placed if sequence >= 0 else rest).append((*part, sequence) if sequence >= 0 else part)
            full = tokens // capacity
            if last and rest:
                placed += [(*part, full) for part in rest]
                rest, full = [], full + 1
            rows = _rows(placed, next_sequence)
            next_sequence += full
            waiting, tokens = rest, sum(len(w[2]) for w in rest)
            return rows

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encoder.encode(text or ""), np.uint32(end_id))
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                waiting += [(doc_id, s, ids[s : s + capacity], len(ids)) for s in range(0, len(ids), capacity)]
                tokens += len(ids)
                if tokens >= group_tokens:
                    yield flush(last=False)
        if waiting:
            yield flush(last=True)

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInPandas(pack, PIECES)
