"""Personal data found by weak supervision.

Strict patterns define the base spans, which always stay. Looser patterns
propose further candidates. Several labelers vote on every candidate: patterns,
lists of known prefixes and endings, and the words around it. Expectation
maximisation over the counts of all vote combinations estimates how reliable
each labeler is, without any labelled data, and a linear classifier trained on
the resulting probabilities decides which further candidates are added.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.llm.weak_labels import labeler_posteriors
from msgflow.session import run_path

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Looser shapes: addresses written out in words, cards next to other digits, and numbers in one to six groups.
_SPELT = re.compile(r"(?<![\w.])[\w.+-]{1,64} ?[\[(](?:at|AT)[\])] ?[\w-]{1,63}(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[a-zA-Z]{2,10})+")
_STRETCH = re.compile(r"[+(0-9][0-9()+ ./-]{8,}")
_CARD_SHAPE = re.compile(
    r"(?<![0-9])(?=((?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\3[0-9]{4,5})(?![0-9])))[0-9]"
)
_NUMBER = re.compile(
    r"(?<![\w.,+/-])(?:\+[0-9]{1,3}|\(?[0-9]{2,5}\)?)(?:[ .-]\(?[0-9]{2,5}\)?){0,4}[ ./-]?\(?[0-9]{2,13}\)?(?![\w/-])"
    r"|(?<![0-9])[0-9]{14,19}(?![0-9])"
)
# Unbroken phone numbers: with a leading zero, or an area code and exchange as in North America.
_NATIONAL = re.compile(r"0[0-9]+|1?(?:[2-9][0-9]{2}){2}[0-9]{4}")

# Top-level domains common in personal addresses.
_ENDINGS = frozenset(["com", "de", "edu", "es", "eu", "fr", "gov", "in", "info", "io", "net", "org", "uk"])
_CUE = {
    "email": re.compile(r"mail|contact|correo|courriel|write to|@", re.I),
    "ip": re.compile(r"\bip\b|host|server|address|adresse", re.I),
    "card": re.compile(r"card|visa|credit|karte|carte|tarjeta|pay", re.I),
    "phone": re.compile(r"phone|tel|call|mobile|fax|anruf|appel|llam|whatsapp", re.I),
}
_NOT = re.compile(r"isbn|order|invoice|version|page|chapter|[$€£%|=]\s*$", re.I)
_WINDOW = 30
_BUCKETS = 1 << 13

CANDIDATE = "struct<kind:string,start:int,stop:int,base:boolean,votes:string,features:array<int>>"


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of all strict matches, in order."""
    found, at = [], text.find("@")
    free = 0  # where the previous address ended
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append((start, 0, free))
        at = text.find("@", max(at + 1, free))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _gaps(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """The stretches of a text that no span covers."""
    free = 0
    for start, _, stop in sorted(taken):
        if start > free:
            yield free, start
        free = max(free, stop)
    yield free, len(text)


def _numeric(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of the gaps that can hold a number, each with the character after it."""
    for start, stop in _gaps(text, taken):
        for m in _STRETCH.finditer(text, start, stop):
            yield m.start(), min(m.end() + 1, stop)


def loose_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Further candidates, searched only between the spans already taken, so that these never hide a neighbour."""
    found = []
    if "at" in text or "AT" in text:
        found += [(m.start(), 0, m.end()) for gap in _gaps(text, taken) for m in _SPELT.finditer(text, *gap)]
    free = 0
    for part in _numeric(text, taken + found):
        for m in _CARD_SHAPE.finditer(text, *part):
            if m.start() >= free and _luhn(_digits(m[1])):
                free = m.end(1)
                found.append((m.start(), 2, free))
    for part in _numeric(text, taken + found):
        for m in _NUMBER.finditer(text, *part):
            if (n := len(_digits(m[0]))) >= 9:
                found.append((m.start(), 2 if n >= 14 else 3, m.end()))
    return sorted(found)


def _votes(text: str, start: int, kind: int, stop: int, base: bool) -> str:
    """One character per labeler: 1 for, 0 against, - no opinion.

    The first is the strict pattern. It judges a further candidate by itself,
    as it may have missed it only for the digits beside it.
    """
    value, digits = text[start:stop], _digits(text[start:stop])
    before, after = text[max(0, start - _WINDOW) : start], text[stop : stop + 1]
    if kind == 0:
        known = value.rpartition(".")[2].strip(" )]").lower() in _ENDINGS
    elif kind == 1:
        known = digits[:1] != "0"
    elif kind == 2:
        known = digits[:1] in ("3", "4", "5", "6") and _luhn(digits)
    else:
        known = 10 <= len(digits) <= 15 and (not value.isdigit() or _NATIONAL.fullmatch(value) is not None)
    strict = base or (0, kind, stop - start) in base_spans(value)
    return "".join(
        [
            "1" if strict else "0",
            "1" if known else "0",
            "1" if _CUE[KINDS[kind]].search(before) else "-",
            "0" if _NOT.search(before) else "-",
            "1" if (not before or before[-1:].isspace() or before[-1] in "(:,;") and not after.isalnum() else "0",
        ]
    )


def _features(text: str, start: int, kind: int, stop: int) -> list[int]:
    """Hashed traits of a candidate and of the words beside it."""
    value, digits = text[start:stop], _digits(text[start:stop])
    shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]", "0", value))[:40]
    before = text[max(0, start - _WINDOW) : start].lower().split()
    after = text[stop : stop + _WINDOW].lower().split()
    traits = [KINDS[kind], f"n{len(value) // 4}", f"d{len(digits)}", f"s{shape}", f"f{value[:1].isdigit()}"]
    if kind == 2:
        traits.append(f"c{_luhn(digits)}")
    traits += [f"b{w}" for w in before[-2:]] + [f"a{w}" for w in after[:1]]
    return [zlib.crc32(f"{KINDS[kind]} {t}".encode()) % _BUCKETS for t in traits]


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        spans = []
        for text in batch["text"]:
            text = text or ""
            base = base_spans(text)
            spans.append(
                [
                    (KINDS[k], s, e, own, _votes(text, s, k, e, own), _features(text, s, k, e))
                    for own, group in ((True, base), (False, loose_spans(text, base)))
                    for s, k, e in group
                ]
            )
        yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})


def _train(features: list[list[int]], truth: np.ndarray, passes: int = 200) -> np.ndarray:
    """Weights of a logistic model over hashed traits; the last weight is the constant."""
    weights = np.zeros(_BUCKETS + 1)
    if not features:
        return weights
    size = np.array([len(f) for f in features])
    rows, columns = np.repeat(np.arange(len(features)), size), np.concatenate(features).astype(np.int64)
    seen = np.bincount(columns, minlength=_BUCKETS) + 1.0
    for _ in range(passes):
        score = np.bincount(rows, weights[columns], len(features)) + weights[-1]
        error = truth - 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        weights[:-1] += np.bincount(columns, error[rows], _BUCKETS) / seen - 1e-3 * weights[:-1]
        weights[-1] += error.mean()
    return weights


def personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    training_rows: int = 20_000,
    threshold: float = 0.9,
) -> DataFrame:
    """One row per document: ``doc_id, spans`` with ``spans`` an array of ``(kind, start, stop, base)``.

    Offsets count code points, ``stop`` excluded; spans are in order. Vote
    counts cover all documents; the classifier is trained on at most
    ``training_rows`` candidates, chosen by hash. A NULL or empty text has no
    spans, repeated rows are searched repeatedly, and an empty table gives an
    empty result.
    """
    path = run_path(docs.sparkSession, "candidates")
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = narrow.schema["doc_id"].dataType.simpleString()
    narrow.mapInPandas(_find, f"doc_id {id_type}, spans array<{CANDIDATE}>").write.parquet(path)
    found = docs.sparkSession.read.parquet(path)

    candidates = found.select("doc_id", F.explode("spans").alias("c")).select("doc_id", "c.*")
    counts = candidates.groupBy("kind", "votes").agg(F.count("*").alias("n")).toPandas()
    belief = {(k, v): p for k, part in counts.groupby("kind") for v, p in labeler_posteriors(part).items()}
    sample = (
        candidates.orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start", "kind")
        .limit(training_rows)
        .select("kind", "votes", "features")
        .toPandas()
    )
    truth = np.array([belief[key] for key in zip(sample["kind"], sample["votes"], strict=True)])
    weights = _train([list(f) for f in sample["features"]], truth)

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            for spans in batch["spans"]:
                out = []
                for s in spans:
                    score = weights[np.asarray(s["features"], np.int64)].sum() + weights[-1]
                    likely = 1 / (1 + np.exp(-score)) >= threshold and belief[s["kind"], s["votes"]] >= threshold
                    if s["base"] or likely:
                        out.append((s["kind"], s["start"], s["stop"], s["base"]))
                kept.append(sorted(out, key=lambda s: (s[1], KINDS.index(s[0]))))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": kept})

    return found.mapInPandas(decide, f"doc_id {id_type}, spans array<struct<kind:string,start:int,stop:int,base:boolean>>")

