"""Personal data in texts: exact patterns, and a semi-Markov conditional
random field for the spellings that patterns miss.

The field scores whole candidate spans (digit groups, check digits, brackets,
what stands beside them), and dynamic programming over spans of bounded
length chooses boundaries and types together.  It is trained in a few seconds
on made-up lines and runs only around digits and spelled-out addresses, since
no other text can hold what it looks for.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwash.llm.texts import slices

KINDS = ("email", "ip", "card", "phone")
FIELD_KINDS = ("email", "card", "phone")  # the pattern of IP addresses misses none
MAX_TOKENS = 15

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

Span = tuple[str, int, int]


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """E-mail addresses, IP addresses, card numbers that pass the Luhn check
    and international phone numbers, by kind and start."""
    spans = list(_emails(text))
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(d := p.lstrip("0")) <= 3 and int(d or 0) <= 255 for p in m[0].split("."))]
        spans += [("card", *m.span()) for m in _CARD.finditer(text)
                  if 13 <= m.end() - m.start() and 13 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d)]
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return spans


# ---- the random field ----

_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.S)
_CANDIDATE = re.compile(r"(?<![0-9])[(+]?[0-9][0-9 ().\-]{5,}[0-9]|"
                        r"[A-Za-z0-9._-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,64}(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]{1,64}){1,4}")
_WORD = re.compile(r"[^\W\d_]+")
CONTEXT = 40  # characters before a candidate in which its last two words are looked up


@dataclass(frozen=True)
class Window:
    """A candidate with the characters beside it, and the words before it."""

    start: int
    text: str
    words: tuple[str, ...]


def _windows(text: str, start: int, end: int) -> Iterator[Window]:
    """The places between two positions that may hold personal data."""
    for candidate in _CANDIDATE.finditer(text, start, end):
        low, high = candidate.span()
        line = text[max(start, low - CONTEXT):low].rpartition("\n")[2]
        low, high = max(start, low - 1), min(end, high + 1)
        yield Window(low, text[low:high], tuple(w.lower() for w in _WORD.findall(line)[-2:]))


def _looks(tokens: list[str], start: int, end: int, words: tuple[str, ...]) -> list[str]:
    """What a candidate span looks like as a whole; the words before the
    window speak for a span at its beginning only."""
    span, numbers = "".join(tokens[start:end]), [t for t in tokens[start:end] if t[0].isdigit()]
    digits, groups = digits_of(span), "-".join(str(len(t)) for t in numbers)
    lead = (numbers[0][0] if numbers[0][0] in "01" else "other") if numbers else "none"
    marks = "".join(sorted({t for t in tokens[start:end] if not t.isalnum()}))
    before, after = tokens[start - 1] if start else " ", tokens[end] if end < len(tokens) else " "
    return [f"digits:{len(digits)}", f"groups:{groups}", f"lead:{lead}:{groups}", f"marks:{marks}",
            f"open:{span[0] in '(+'}", f"spelled:{'at' in tokens[start:end]}",
            f"beside:{before.isspace()}{before.isalnum()}{after.isalnum()}{before in '.-/(['}",
            f"luhn:{len(digits) > 12 and passes_luhn(digits)}", *(f"word:{w}" for w in words if start <= 1)]


def _segments(tokens: list[str], words: tuple[str, ...]) -> Iterator[tuple[tuple[int, int, str], list[str]]]:
    """All candidate spans in order of their ends, with their features;
    entities begin and end with more than a space."""
    for end in range(1, len(tokens) + 1):
        yield (end - 1, end, "none"), ["none", f"none:{'digit' if tokens[end - 1][0].isdigit() else 'other'}"]
        if tokens[end - 1].isalnum():
            for start in range(max(0, end - MAX_TOKENS), end):
                if not tokens[start].isspace() and (tokens[start].isalnum() or tokens[start] in "(+"):
                    looks = _looks(tokens, start, end, words)
                    for kind in FIELD_KINDS:
                        yield (start, end, kind), [kind, *(f"{kind}:{look}" for look in looks)]


# What made-up training lines say before each kind of entity, and before numbers that are none.
_LEADS = {
    "phone": ["call", "phone:", "phone number", "tel", "tel.", "mobile", "fax", "ring me at", "reach us on"],
    "email": ["mail", "write to", "contact", "address:"], "card": ["card", "paid with", "card number"],
    "none": ["order", "order number", "invoice", "ticket no.", "ref", "isbn", "case", "item", "part number", "serial",
             "tracking", "id", "version", "total of", "account", "code", "table", "dated"]}
_NEUTRAL = ["", "", "see", "or", "and", "is", "the", "at", "on", "for"]


def _entity(rng: random.Random) -> tuple[str, str]:
    """A made-up entity or look-alike, and its type."""
    def number(pattern: str) -> str:
        """Every 9 becomes any digit, every 8 one above 1."""
        return "".join(rng.choice({"9": "0123456789", "8": "23456789"}.get(c, c)) for c in pattern)

    def card() -> str:
        body = number("9" * 15)
        return next(body + c for c in "0123456789" if passes_luhn(body + c))

    full = card()
    name, host = rng.choice(["ann", "li.wei", "sales", "jo-b"]), rng.choice(["mail", "corp", "uni"])
    entity, kind = rng.choice([
        *((number(shape), "phone") for shape in (
            "(899) 999-9999", "899-999-9999", "899.999.9999", "(899) 999 9999", "899 999 9999", "+1 (899) 999-9999",
            "1-899-999-9999", "089 9999 9999", "0899 999 9999", "08999 999999", "01 99 99 99 99", "089 9999999", "089 999999")),
        *((" ".join(full[k:k + 4] for k in range(0, 16, 4)), "card"), (full, "card")) * 2,
        ("-".join(full[k:k + 4] for k in range(0, 16, 4)), "card"),
        (f"{name} [at] {host} [dot] com", "email"), (f"{name}(at){host}.org", "email"),
        *((number(shape), "none") for shape in (
            "2099-01-19", "2099-01-19 19", "09.19.2099", "9999-9999", "8.9.99 9999", "99.999.999", "978-9-9999-9999-1",
            "9999 9999 999", "999 999 999 999", "199 999 9999", "10.9999/999.999.9999", "10.9999/899.999.9999",
            "/899-999-9999", "9999 9999 9999 9999", "89 99 99 99 99", "8.99999999", "89 999 999", "899999-999",
            "89 99 99 99 99 99", "99.9999 -99.9999", "999.999.999.999", "f99999999c", "b9999999999999e", "a999999999 9",
            "9" * rng.randint(6, 18), "9" * rng.randint(6, 18)))])
    if kind == "none" and _CARD.fullmatch(entity) and 12 < len(digits_of(entity)) < 20 and passes_luhn(digits_of(entity)):
        kind = "card"
    return entity, kind


def made_up_line(rng: random.Random) -> tuple[str, list[Span]]:
    """A made-up line and the personal data in it: one entity or look-alike,
    or a row of numbers."""
    entity, kind = _entity(rng)
    row = [(entity, kind)]
    while kind in ("phone", "card") and rng.random() < 0.3:
        row += [other for other in [_entity(rng)] if other[1] == kind]
    if kind == "phone" and len(row) == 1 and entity[0] not in "(+" and rng.random() < 0.4:
        row = [(entity, "none")]  # an order number, say, that is grouped like a telephone number
        before = rng.choice(_LEADS["none"])
    else:
        before = rng.choice(_LEADS[kind] if rng.random() < 0.5 else _NEUTRAL)
    text, spans = before and f"{before} ", []
    for k, (entity, kind) in enumerate(row):
        text += " " * (k > 0)
        spans += [(kind, len(text), len(text) + len(entity))] if kind != "none" else []
        text += entity
    return text + rng.choice(["", " or", ", so", "."]), spans


@dataclass
class _Lattice:
    """All candidate spans of one training window as arrays."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray  # one row of weight numbers per span, filled up with 0
    gold: np.ndarray

    def __post_init__(self) -> None:
        places = range(self.ends[-1] + 1)
        self.ending = [np.flatnonzero(self.ends == place) for place in places]
        self.starting = [np.flatnonzero(self.starts == place) for place in places]

    def marginals(self, scores: np.ndarray) -> np.ndarray:
        """The probability of each span over all ways to cut the window."""
        forward, backward = np.zeros(len(self.ending)), np.zeros(len(self.ending))
        for place, own in list(enumerate(self.ending))[1:]:
            forward[place] = np.logaddexp.reduce(forward[self.starts[own]] + scores[own])
        for place, own in list(enumerate(self.starting))[-2::-1]:
            backward[place] = np.logaddexp.reduce(backward[self.ends[own]] + scores[own])
        return np.exp(forward[self.starts] + scores + backward[self.ends] - forward[-1])


class SpanField:
    """A semi-Markov conditional random field over token spans."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}

    def fit(self, lines: list[tuple[str, list[Span]]], rounds: int = 8, rate: float = 0.5) -> SpanField:
        """Follow the gradient of the log-likelihood window by window."""
        numbers: dict[str, int] = {"": 0}
        lattices = [self._lattice(window, spans, numbers)
                    for text, spans in lines for window in _windows(text, 0, len(text))]
        weights = np.zeros(len(numbers))
        for step in range(rounds):
            for lattice in lattices:
                surprise = lattice.gold - lattice.marginals(weights[lattice.features].sum(axis=1))
                np.add.at(weights, lattice.features, rate / (1 + step) ** 0.5 * surprise[:, None])
                weights[0] = 0.0
        self.weights = dict(zip(numbers, weights.tolist()))
        return self

    @staticmethod
    def _lattice(window: Window, spans: list[Span], numbers: dict[str, int]) -> _Lattice:
        tokens = _TOKEN.findall(window.text)
        at = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]) + window.start
        segments, features = zip(*_segments(tokens, window.words))
        rows = [[numbers.setdefault(f, len(numbers)) for f in names] for names in features]
        width = max(map(len, rows))
        inside = {k for k, place in enumerate(at) if any(first <= place < last for _, first, last in spans)}
        gold = [start not in inside if kind == "none" else (kind, at[start], at[end]) in spans
                for start, end, kind in segments]
        return _Lattice(np.array([s[0] for s in segments]), np.array([s[1] for s in segments]),
                        np.array([row + [0] * (width - len(row)) for row in rows], np.int32),
                        np.array(gold, float))

    def best(self, window: Window) -> list[Span]:
        """The most likely spans of a window, counted from its start; memory
        grows with its tokens, not with the candidate spans."""
        tokens = _TOKEN.findall(window.text)
        at = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).tolist()
        get = self.weights.get
        best, back = [0.0] + [-np.inf] * len(tokens), [None] * (len(tokens) + 1)
        for segment, features in _segments(tokens, window.words):
            score = sum(get(f, 0.0) for f in features)
            if best[segment[0]] + score > best[segment[1]]:
                best[segment[1]], back[segment[1]] = best[segment[0]] + score, segment
        spans, end = [], len(tokens)
        while end:
            start, _, kind = back[end]
            if kind != "none":
                spans.append((kind, at[start], at[end]))
            end = start
        return spans[::-1]


@lru_cache
def trained_field(lines: int = 1600, seed: int = 11) -> SpanField:
    rng = random.Random(seed)
    return SpanField().fit([made_up_line(rng) for _ in range(lines)])


def personal_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The spans found by pattern, and these with what the field adds between
    them; both by kind and start."""
    base = pattern_spans(text)
    added, free = [], 0
    searched = "at" in text or _DIGIT.search(text)
    for start, end in [*sorted(span[1:] for span in base), (len(text), len(text))] if searched else ():
        for window in _windows(text, free, start) if free < start else ():
            added += [(kind, window.start + first, window.start + last) for kind, first, last in field.best(window)]
        free = max(free, end)
    order = {kind: k for k, kind in enumerate(KINDS)}
    return base, sorted(base + added, key=lambda s: (order[s[0]], s[1]))


def redacted(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind, as in ``<PHONE>``."""
    pieces, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            pieces += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*pieces, text[done:]])


def find_personal_data(df: DataFrame, text: str = "text", redact: bool = False) -> DataFrame:
    """Add ``pattern_spans`` and ``spans`` (``kind:start:end``, comma-joined,
    in code points) to every row; with ``redact`` the text itself loses them.

    A null text has no spans and stays null.  Repeated rows are searched one
    by one, an empty table stays empty, and the other columns are passed
    through, except that columns of those two names are replaced.
    """
    field = trained_field()
    kept = df.drop("pattern_spans", "spans")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            base, spans, texts = [], [], []
            for value in batch.column(text).to_pylist():
                by_pattern, found = personal_spans(value or "", field)
                base.append(",".join(f"{k}:{s}:{e}" for k, s, e in by_pattern))
                spans.append(",".join(f"{k}:{s}:{e}" for k, s, e in found))
                texts.append(redacted(value, found) if redact and found else value)
            columns = [pa.array(texts, field_.type) if redact and field_.name == text else column
                       for field_, column in zip(batch.schema, batch.columns)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(base, pa.string()), pa.array(spans, pa.string())],
                                             [*batch.schema.names, "pattern_spans", "spans"])

    schema = kept.withColumns({"pattern_spans": F.lit(""), "spans": F.lit("")}).schema
    return kept.mapInArrow(search, schema)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts per kind, a digest of the pattern spans, and all spans of every
    document."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    counts = [F.regexp_count("pattern_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("pattern_spans", 256).alias("base_sha256"), "spans")
