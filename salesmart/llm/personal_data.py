"""Personal data in texts: exact rules, and boosted trees over looser candidates.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; what they find is always redacted.  Looser patterns propose many
more, overlapping spans.  Trees learn from the strict finds what such data
looks like in format and context, with the deciding mark (the plus sign, the
at sign, the check digit) hidden in part of the examples, and accept proposals
above a threshold that holds its precision on held-out examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import boosting
from salesmart.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
# Strict patterns.  An address is found from its at sign, which keeps long texts cheap.
DOMAIN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"
CARD = r"[0-9](?:[ -]?[0-9])+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Looser patterns, tried at every place where they can start.
LOOSE = {
    "email": r"(?<![\w.])[\w.%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,64}(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{2,24}){1,4}",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?: ?[.,] ?[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ ./-]?[0-9]){8,15}(?![0-9])",
    "phone": r"(?<![0-9+])\+?[0-9(][ ().0-9/-]{6,20}[0-9](?![0-9])",
}
CUES = re.compile(r"(?i)\b(?:tel|phone|fax|call|mail|contact|card|visa|ip|host|address)\b")
CONTEXT_CHARS = 24
# The mark that decides for the strict rule: feature 0; it is hidden in every second example.
FEATURES = 12

# Bound on the examples that the trees are fitted to, drawn by hash from the proposals of all texts.
TRAINING_ROWS = 8000
# Strict finds miss some real data, so a few of the counted errors are none.
PRECISION = 0.95
LEAST_POSITIVES = 20
EXAMPLE_SCHEMA = "kind int, label double, features array<double>, draw long"
SPAN = "struct<kind: string, start: int, end: int>"
RESULT_SCHEMA = f"doc_id long, base_spans array<{SPAN}>, spans array<{SPAN}>, redacted string"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


class Classifier(NamedTuple):
    model: boosting.Model
    threshold: float


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Validated matches of each strict pattern: leftmost, not overlapping within a kind."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    free = 0
    for m in re.finditer(DOMAIN, text):
        before = text[max(free, text.rfind("@", free, m.start()) + 1):m.start()]
        local = len(before) - len(before.rstrip(LOCAL_CHARS))
        if local:
            found["email"].append((m.start() - local, m.end()))
            free = m.end()
    for m in re.finditer(IP, text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
            found["ip"].append(m.span())
    for m in re.finditer(CARD, text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found["card"].append(m.span())
    for m in re.finditer(PHONE, text):
        if 9 <= len(_digits(m[0])) <= 15:
            found["phone"].append(m.span())
    return found


def _features(kind: str, text: str, start: int, end: int) -> list[float]:
    span, digits = text[start:end], _digits(text[start:end])
    before, after = text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS]
    mark = {"email": "@" in span, "ip": span.count(".") == 3, "phone": "+" in span,
            "card": bool(digits) and passes_luhn(digits)}[kind]
    groups = re.findall("[0-9]+", span)
    return [float(x) for x in (
        mark, len(digits), len(span.lstrip("+")), len(groups), max(map(len, groups), default=0), len(groups[-1]) if groups else 0,
        span.count("("), span.count("-"), span.count(" "), bool(CUES.search(before)),
        before[-1:].isalnum(), len(_digits(before + after)))]


def _overlaps(span: tuple[int, int], others: list[tuple[int, int]]) -> bool:
    return any(span[0] < end and start < span[1] for start, end in others)


def _proposals(text: str, strict: dict) -> Iterator[tuple[str, int, int, bool]]:
    """Loose matches, each with whether it covers a strict find of its kind."""
    for kind, pattern in LOOSE.items():
        for m in re.finditer(pattern, text):
            yield kind, *m.span(), _overlaps(m.span(), strict[kind])


def _texts_with_marks(texts: pa.Array) -> list[str]:
    """Texts that hold a digit or an at sign, and empty ones for the rest, where no pattern matches."""
    marked = pc.match_substring_regex(pc.fill_null(texts, ""), r"[0-9@]|[(\[]at[)\]]").to_pylist()
    return [text if m else "" for text, m in zip(texts.to_pylist(), marked)]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for text in filter(None, _texts_with_marks(batch.column("text"))):
            for kind, start, end, label in _proposals(text, strict_spans(text)):
                rows.append((KINDS.index(kind), float(label), _features(kind, text, start, end),
                             hash((start, end, len(text), ord(text[start]), ord(text[end - 1])))))
        if rows:
            kind, label, features, draw = zip(*rows)
            yield pa.record_batch({"kind": pa.array(kind, pa.int32()), "label": label,
                                   "features": features, "draw": pa.array(draw, pa.int64())})


def fit_classifiers(docs: DataFrame) -> dict[str, Classifier]:
    """One classifier per kind, from at most ``TRAINING_ROWS`` examples drawn by hash.

    A kind with too few strict finds to hold its precision gets none.
    """
    examples = docs.select("text").mapInArrow(_examples, EXAMPLE_SCHEMA)
    rows = examples.orderBy(F.xxhash64("draw", "features"), "kind", "label").limit(TRAINING_ROWS).collect()
    found = {}
    for number, kind in enumerate(KINDS):
        own = [r for r in rows if r.kind == number]
        features = np.array([r.features for r in own]).reshape(-1, FEATURES)
        labels = np.array([r.label for r in own])
        held_out = np.arange(len(own)) % 3 == 0
        if min(labels[held_out].sum(), labels[~held_out].sum()) < LEAST_POSITIVES:
            continue
        hidden = features.copy()
        hidden[::2, 0] = 0
        model = boosting.fit(hidden[~held_out], labels[~held_out])
        threshold = boosting.threshold_for_precision(
            model.probability(hidden[held_out]), labels[held_out], PRECISION, LEAST_POSITIVES)
        found[kind] = Classifier(model, threshold)
    return found


def _accepted(text: str, strict: dict, classifiers: dict[str, Classifier]) -> list[tuple[str, int, int]]:
    """Strict finds, then accepted proposals from the most to the least probable, without overlaps."""
    spans = [(kind, *span) for kind in KINDS for span in strict[kind]]
    taken = [span[1:] for span in spans]
    proposals = [p for p in _proposals(text, strict) if not p[3] and p[0] in classifiers]
    scored = []
    for kind in classifiers:
        own = [p for p in proposals if p[0] == kind]
        if own:
            p = classifiers[kind].model.probability(np.array([_features(kind, text, s, e) for _, s, e, _ in own]))
            scored += [(-x, kind, s, e) for x, (_, s, e, _) in zip(p, own) if x >= classifiers[kind].threshold]
    for _, kind, start, end in sorted(scored):
        if not _overlaps((start, end), taken):
            taken.append((start, end))
            spans.append((kind, start, end))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Put ``[KIND]`` in place of each span; spans that overlap become one, named after the first."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame, classifiers: dict[str, Classifier] | None = None,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Find and redact personal data in every whole text.

    Takes ``doc_id`` and ``text``, and passes on the columns named in ``keep``;
    others are ignored.  Returns one row per input row: ``doc_id``,
    ``base_spans`` found by the strict rules, all ``spans``, both by kind and
    start with ends exclusive and counted in characters, and the ``redacted``
    text.  A null text has no spans and stays null.  Classifiers are fitted to
    the same documents unless given.
    """
    classifiers = fit_classifiers(docs) if classifiers is None else classifiers

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_rows = lambda spans: [{"kind": k, "start": s, "end": e} for k, s, e in spans]
        for batch in slices(batches):
            base, spans, redacted = [], [], batch.column("text").to_pylist()
            for i, text in enumerate(_texts_with_marks(batch.column("text"))):
                strict = strict_spans(text)
                base.append(as_rows((kind, *span) for kind in KINDS for span in strict[kind]))
                found = _accepted(text, strict, classifiers) if text else []
                spans.append(as_rows(found))
                if found:
                    redacted[i] = redact(text, found)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "base_spans": pa.array(base, SPAN_TYPE),
                "spans": pa.array(spans, SPAN_TYPE), "redacted": pa.array(redacted, pa.string())}
                | {c: batch.column(c) for c in keep})

    rows = docs.select(F.col("doc_id").cast("long"), "text", *keep)
    schema = ", ".join([RESULT_SCHEMA, *(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)])
    return rows.mapInArrow(find, schema)
