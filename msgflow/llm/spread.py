"""Which hashes occur more than once in a corpus, without a row per hash.

Documents are dealt into blocks of a few megabytes of text. Every block sends
its sorted distinct hashes, packed as bytes, to slices of the hash space. Each
slice counts them over all blocks and answers every block with those of its
hashes that occur elsewhere too. Copies within a block are counted before they
are sent, so a hash that is everywhere arrives once per block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENT = "block int, slice int, hashes binary, counts binary"


def in_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> tuple[DataFrame, int]:
    """``block, doc_id, text`` and the number of blocks; ``doc_id`` as a string, NULL texts as empty."""
    rows = docs.select(
        F.col(id_col).cast("string").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )
    size = rows.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    return rows.select(F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int").alias("block"), "*"), blocks


_FIRST = 128  # marks, in an answer, the block that comes first of those that hold the hash


def squeeze(hashes: np.ndarray) -> bytes:
    """Sorted hashes as differences, equal bytes of all differences together, which compresses well."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def expand(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def pack(block: int, hashes: np.ndarray, slices: int) -> pd.DataFrame:
    """Rows that send all ``hashes`` (with repeats) of a block to their slices."""
    hashes, counts = np.unique(hashes, return_counts=True)
    counts = np.minimum(counts, 255).astype(np.uint8)
    limits = np.array([(s << 64) // slices for s in range(1, slices)], np.uint64)
    ends = np.concatenate([[0], np.searchsorted(hashes, limits), [len(hashes)]])
    rows = [
        (block, s, squeeze(hashes[a:b]), counts[a:b].tobytes())
        for s, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True))
        if b > a
    ]
    return pd.DataFrame(rows, columns=["block", "slice", "hashes", "counts"])


def unpack(answers: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The answered hashes of a block in order, how often each occurs (at most 127), and if the block is its first."""
    if answers.empty:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint8), np.zeros(0, bool)
    hashes = np.concatenate([expand(h) for h in answers["hashes"]])
    counts = np.frombuffer(b"".join(answers["counts"]), np.uint8)
    order = hashes.argsort()
    return hashes[order], counts[order] & (_FIRST - 1), counts[order] >= _FIRST


class Known:
    """Looks up many hashes among few sorted ones."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.maybe = np.zeros(1 << max(10, min(26, 4 + int(len(hashes)).bit_length())), bool)
        self.maybe[self._cell(hashes)] = True

    def _cell(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(24)) & np.uint64(len(self.maybe) - 1)).astype(np.int64)  # the last bits may be cut off

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``wanted`` of hashes that are known, and their places among the known ones."""
        likely = np.flatnonzero(self.maybe[self._cell(wanted)])
        likely = likely[wanted[likely].argsort()]  # in order, neighbouring lookups touch the same memory
        if not len(likely) or not len(self.hashes):
            return likely[:0], likely[:0]
        at = np.minimum(np.searchsorted(self.hashes, wanted[likely]), len(self.hashes) - 1)
        right = self.hashes[at] == wanted[likely]
        return likely[right], at[right]


def _count(part: pd.DataFrame) -> pd.DataFrame:
    part = part.sort_values("block")
    each = [expand(h) for h in part["hashes"]]
    hashes = np.concatenate(each)
    order = hashes.argsort(kind="stable")
    ranked = hashes[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    total = np.add.reduceat(np.frombuffer(b"".join(part["counts"]), np.uint8)[order], first, dtype=np.uint32)
    total = np.minimum(total, _FIRST - 1).astype(np.uint8)
    places = np.empty(len(hashes), np.uint8)
    places[order] = np.repeat(total, np.diff(np.append(first, len(hashes))))
    often = places > 1
    places[order[first]] |= _FIRST
    ends = np.cumsum([len(h) for h in each])
    rows = []
    for block, s, a, b in zip(part["block"], part["slice"], np.append(0, ends[:-1]), ends, strict=True):
        if (keep := often[a:b]).any():
            rows.append((block, s, squeeze(hashes[a:b][keep]), places[a:b][keep].tobytes()))
    return pd.DataFrame(rows, columns=["block", "slice", "hashes", "counts"])


def repeated(sent: DataFrame) -> DataFrame:
    """Answer every block with its hashes that occur more than once in all blocks together."""
    return sent.groupBy("slice").applyInPandas(_count, SENT)


def with_answers(blocks: DataFrame, answers: DataFrame, use: Callable, schema: str) -> DataFrame:
    """Run ``use(texts, answers)`` for every block."""
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(use, schema)
