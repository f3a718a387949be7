"""Group spelling variants: words that differ by one letter from a far more common word.

Letters are hashed to a few symbols, so a word has few different neighbours at
a distance of one edit: about two per letter and symbol. All of them are
generated for each distinct reduced word, as 64-bit codes, and joined with the
codes of the reduced vocabulary. Words whose reduced forms meet are then
compared letter by letter. Two words within one edit always have reduced forms
within one edit, so no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.session import run_path

RUN = r"[A-Za-zÀ-ÿ]+"
SYMBOLS = 8

# Code of a reduced word: the sum of symbol x BASE^position, modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def small_letters(text):
    """``text`` with A-Z made small and all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n``: how often each run of Latin letters occurs in all texts, A-Z made small."""
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(RUN), F.lit(0))).alias("run"))
    spelled = found.groupBy("run").count()
    return spelled.groupBy(small_letters(F.col("run")).alias("word")).agg(F.sum("count").alias("n"))


def _powers(longest: int) -> np.ndarray:
    factors = np.full(longest + 1, _BASE, np.uint64)
    factors[0] = 1
    return factors.cumprod(dtype=np.uint64)


def _layout(words: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Length and first place of each word, and each letter's place in its word, for words laid end to end."""
    lengths = words.str.len().to_numpy(np.int64)
    starts = np.cumsum(lengths) - lengths
    return lengths, starts, np.arange(lengths.sum()) - np.repeat(starts, lengths)


def _codes(symbols: np.ndarray, lengths: np.ndarray, starts: np.ndarray, place: np.ndarray) -> np.ndarray:
    return np.add.reduceat(symbols * _powers(int(lengths.max()))[place], starts)


def _reduce(batches: Iterator[pd.DataFrame], symbols: int) -> Iterator[pd.DataFrame]:
    """Add the reduced form of each word, as text, and its code."""
    for words in batches:
        if words.empty:
            continue
        letters = np.frombuffer("".join(words["word"]).encode("utf-32-le"), np.uint32)
        reduced = letters % symbols
        lengths, starts, place = _layout(words["word"])
        shown = (reduced + ord("0")).astype("<u4").tobytes().decode("utf-32-le")
        yield words.assign(
            shape=[shown[a : a + n] for a, n in zip(starts.tolist(), lengths.tolist())],
            code=_codes(reduced.astype(np.uint64) + np.uint64(1), lengths, starts, place).view(np.int64),
        )


def _neighbours(batches: Iterator[pd.DataFrame], symbols: int) -> Iterator[pd.DataFrame]:
    """All reduced words at most one edit from each given one, as pairs of codes, the smaller code first.

    The larger code's word yields the pairs in which it comes second, so every pair is found once from either side.
    """
    base, inverse = np.uint64(_BASE), np.uint64(_INVERSE)
    every = np.arange(1, symbols + 1, dtype=np.uint64)
    for shapes in batches:
        # A few words at a time: a word of n letters has about 2 * symbols * n neighbours.
        size = shapes["shape"].str.len().cumsum() // 100_000
        for _, part in shapes.groupby(size)["shape"]:
            letters = np.frombuffer("".join(part).encode("utf-32-le"), np.uint32)
            symbol = (letters - ord("0")).astype(np.uint64) + np.uint64(1)
            lengths, starts, place = _layout(part)
            power = _powers(int(lengths.max()) + 1)
            term = symbol * power[place]
            code = np.add.reduceat(term, starts)
            whole = np.repeat(code, lengths)
            upto = np.cumsum(term, dtype=np.uint64)
            before = upto - term - np.repeat((upto - term)[starts], lengths)
            after = whole - before - term
            owner = np.repeat(np.arange(len(part)), lengths)
            deleted = before + after * inverse
            replaced = (before + after)[:, None] + power[place][:, None] * every
            inserted = (before + (whole - before) * base)[:, None] + power[place][:, None] * every
            appended = code[:, None] + power[lengths][:, None] * every
            near = np.concatenate([deleted, replaced.ravel(), inserted.ravel(), appended.ravel()]).view(np.int64)
            by_letter = np.repeat(owner, symbols)
            owners = np.concatenate([owner, by_letter, by_letter, np.repeat(np.arange(len(part)), symbols)])
            own = code.view(np.int64)[owners]
            first = own <= near
            yield pd.DataFrame({"code": own[first], "near": near[first]})


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """``word, n, near_word, near_n``: all pairs of words one inserted, deleted or replaced letter apart, both ways round."""
    spark, path = words.sparkSession, run_path(words.sparkSession, "vocabulary")
    words.select("word", "n").mapInPandas(
        lambda batches: _reduce(batches, symbols), "word string, n long, shape string, code long"
    ).write.parquet(path)
    reduced = spark.read.parquet(path)
    candidates = (
        reduced.select("shape")
        .distinct()
        .mapInPandas(lambda batches: _neighbours(batches, symbols), "code long, near long")
        .join(reduced.select(F.col("code").alias("near")), "near", "left_semi")
        .distinct()
    )
    one = reduced.select("code", F.struct("word", "n").alias("one"))
    other = reduced.select(F.col("code").alias("near"), F.struct("word", "n").alias("other"))
    pairs = candidates.join(one, "code").join(other, "near").where("levenshtein(one.word, other.word, 1) = 1")
    # Words with the same reduced form meet both ways round already.
    both = F.array(F.struct(F.col("one").alias("a"), F.col("other").alias("b")), F.struct(F.col("other").alias("a"), F.col("one").alias("b")))
    met = F.when(F.col("code") == F.col("near"), F.slice(both, 1, 1)).otherwise(both)
    return pairs.select(F.inline(met)).selectExpr("a.word", "a.n", "b.word AS near_word", "b.n AS near_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: follow ``word, form`` to the end, in steps that double in length.

    Counts grow with every form, so there are no circles and few steps.
    """
    spark, moved, at = forms.sparkSession, True, forms.withColumnRenamed("form", "root")
    while moved:
        path = run_path(spark, "roots")
        further = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        at.join(further, "root", "left").selectExpr(
            "word", "coalesce(next, root) AS root", "next IS NOT NULL AS moved"
        ).write.parquet(path)
        at = spark.read.parquet(path)
        moved = not at.where("moved").isEmpty()
        at = at.select("word", "root")
    return at


def spelling_variants(
    docs: DataFrame,
    text_col: str = "text",
    min_letters: int = 6,
    min_count: int = 5,
    times: int = 5,
    symbols: int = SYMBOLS,
) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    Words are runs of Latin letters with at least ``min_letters`` letters and
    ``min_count`` occurrences ``n``. ``form`` is the most common word one edit
    away (of equals the first in code point order), if it is at least ``times``
    as common, and ``root`` the end of that chain of forms, the word itself if
    it has none. ``n_near`` counts all words one edit away. NULL and empty texts
    have no words; repeated documents count again; an empty table gives an
    empty result. Texts and words may have any length.
    """
    spark, path = docs.sparkSession, run_path(docs.sparkSession, "words")
    word_counts(docs, text_col).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)).write.parquet(path)
    words = spark.read.parquet(path)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("word")))
    near_path = run_path(spark, "near-words")
    near_words(words, symbols).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")).join(
        words, "word", "right"
    ).select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.less") >= F.col("n") * times, F.struct("best.word", (-F.col("best.less")).alias("n"))).alias("form"),
    ).write.parquet(near_path)
    found = spark.read.parquet(near_path)
    roots = _last_forms(found.where("form IS NOT NULL").selectExpr("word", "form.word AS form"))
    return found.join(roots, "word", "left").select(
        "word",
        F.col("form.word").alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        F.col("form.n").alias("form_n"),
    )
