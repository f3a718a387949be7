"""Remove long passages that occur more than once, by refining suffix buckets.

Suffixes that begin with the same byte share a bucket. Buckets for strings of
twice the length come from pairs of bucket identifiers, that of a suffix and
that of the suffix where its first half ends, and the same step is used again
on its own result until the strings have the full length. Identifiers are
hashes, so every task can refine its documents alone; only what may repeat is
compared across the corpus. For that, each window of the full length names the
rarest-looking short bucket inside it. Equal windows name equal buckets, so a
window whose named bucket occurs once is unique and is never sent. Texts that
are equal as a whole are recognised first, and one of them sends its windows
for all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.llm import spread

_SEED = 64  # length of the strings in the named buckets
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_AT_ONCE = 1 << 18
_PLACE = np.uint64((1 << 28) - 1)


def _pair(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Bucket identifiers from those of two offsets."""
    out = first * np.uint64(0x9E3779B97F4A7C15)
    out += later
    out ^= out >> np.uint64(31)
    return out


def refine(buckets: np.ndarray, length: int, target: int) -> np.ndarray:
    """From buckets of strings of ``length`` bytes to buckets of ``target`` bytes."""
    while length < target:
        step = min(length, target - length)
        buckets = _pair(buckets[:-step], buckets[step:])
        length += step
    return buckets


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _pieces(texts: pd.Series) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Documents joined to pieces of a size that suits the processor's cache: row numbers, document ends and bytes."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        rows.append(row)
        parts.append(text.encode("utf-8", "surrogatepass"))
        size += len(parts[-1])
        if size >= _AT_ONCE or row == len(texts) - 1:
            yield rows, np.cumsum([len(p) for p in parts]), np.frombuffer(b"".join(parts), np.uint8)
            rows, parts, size = [], [], 0


def _whole(texts: pd.Series) -> np.ndarray:
    """A hash of each whole text."""
    digests = [hashlib.blake2b(t.encode("utf-8", "surrogatepass"), digest_size=8).digest() for t in texts]
    return np.frombuffer(b"".join(digests), np.uint64)


def _starts(ends: np.ndarray, window: int) -> np.ndarray:
    """Where windows start that lie within one document."""
    inside = np.ones(max(0, int(ends[-1]) - window + 1), bool)
    for end in ends[:-1]:
        inside[max(0, end - window + 1) : end] = False
    return np.flatnonzero(inside)


def _named(short: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """The place of the short bucket that each window names."""
    smallest = _smallest((short & ~_PLACE) | np.arange(len(short), dtype=np.uint64), window - _SEED + 1)
    return (smallest[starts] & _PLACE).astype(np.int64)


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 400, block_bytes: int = 12_000_000
) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Removes every byte that lies in a string of ``window`` bytes (at least 64)
    that also starts anywhere else, in the same document or another; strings
    are judged before anything is removed. ``n_spans`` counts the runs removed
    and ``kept`` is the rest as UTF-8 bytes. NULL texts count as empty, and
    shorter texts stay whole. Repeated rows repeat each other's text, and an
    empty table gives an empty result.
    """
    blocks, count = spread.in_blocks(docs, id_col, text_col, block_bytes)

    def name_buckets(part: pd.DataFrame) -> pd.DataFrame:
        texts = part["text"][part["text"].str.len() > 0]
        hashes = [_whole(texts)]
        for _, ends, data in _pieces(texts):
            if len(data) >= window:
                short = refine(_BYTES[data], 1, _SEED)
                hashes.append(short[np.unique(_named(short, _starts(ends, window), window))])
        return spread.pack(int(part["block"].iloc[0]), np.concatenate(hashes), count)

    def send_windows(part: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        buckets, _, first = spread.unpack(answers)
        shared, texts = spread.Known(buckets), part["text"]
        whole = _whole(texts)
        copies, which = shared.find(whole)
        hashes = [whole[copies]]
        sends = np.ones(len(texts), bool)
        sends[copies] = False
        mine = copies[first[which]]  # copies whose text this block is the first to hold
        sends[mine[np.unique(whole[mine], return_index=True)[1]]] = True
        for _, ends, data in _pieces(texts[sends]):
            if len(data) >= window:
                short, starts = refine(_BYTES[data], 1, _SEED), _starts(ends, window)
                named = _named(short, starts, window)
                may_repeat = np.zeros(len(short), bool)
                places = np.unique(named)
                may_repeat[places[shared.find(short[places])[0]]] = True
                may_repeat = starts[may_repeat[named]]
                hashes.append(refine(short, _SEED, window)[may_repeat])
        return spread.pack(int(part["block"].iloc[0]) if len(part) else 0, np.concatenate(hashes), count)

    def cut(part: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        shared = spread.Known(spread.unpack(answers)[0])
        copies = np.zeros(len(part), bool)
        copies[shared.find(_whole(part["text"]))[0]] = True
        out = []
        for rows, ends, data in _pieces(part["text"]):
            gone = np.zeros(len(data), bool)
            if len(data) >= window:
                starts = _starts(ends, window)
                repeats = starts[shared.find(refine(_BYTES[data], 1, window)[starts])[0]]
                change = np.zeros(len(data) + 1, np.int32)  # each start is there once
                change[repeats] += 1
                change[repeats + window] -= 1
                gone = np.cumsum(change[:-1]) > 0
            for row, start, end in zip(rows, np.append(0, ends[:-1]), ends, strict=True):
                lost = gone[start:end] | (copies[row] & (end - start >= window))
                spans = int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum())
                out.append((part["doc_id"].iloc[row], int(end - start), int(lost.sum()), spans, data[start:end][~lost].tobytes()))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    named = blocks.groupBy("block").applyInPandas(name_buckets, spread.SENT)
    windows = spread.with_answers(blocks, spread.repeated(named), send_windows, spread.SENT)
    schema = "doc_id string, n_bytes long, n_removed long, n_spans long, kept binary"
    id_type = docs.schema[id_col].dataType
    return spread.with_answers(blocks, spread.repeated(windows), cut, schema).withColumn(
        "doc_id", F.col("doc_id").cast(id_type)
    )
