"""Document quality rules, run as a short-circuit cascade.

Every rule is a function from ``Texts`` to a mask of rejected texts.  A small
sample tells what each rule costs and how much it rejects; the rules then run
in order of rejections per second, each only over the texts that all earlier
ones kept.  The order never changes the verdict, only its price.

The rules hold for prose in any script that puts spaces between words.  Those
on lines need ``LEAST_LINES`` lines, since one odd line says little.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwash.llm.texts import SPACE, Fingerprints, Texts, scramble, slices, windows

Rule = Callable[[Texts], np.ndarray]

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_LETTERS = _CAPITALS | np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1)) | (np.arange(256) >= 0xC0)
_SHOUTS = np.isin(np.arange(256), list(b"!?"))
_LATER_BYTES = (np.arange(256) & 0xC0) == 0x80  # all but the first byte of a code point
LEAST_LINES = 4


def _n_words(texts: Texts) -> np.ndarray:
    return np.bincount(texts.text_of(texts.words()[0]), minlength=texts.n)


def many_symbols(texts: Texts) -> np.ndarray:
    """More than one mark-up symbol for every ten words."""
    return 10 * texts.count(_SYMBOLS[texts.data]) > _n_words(texts)


def mostly_capitals(texts: Texts) -> np.ndarray:
    """More than half of the letters are capitals A-Z."""
    return 2 * texts.count(_CAPITALS[texts.data]) > texts.count(_LETTERS[texts.data])


def mostly_shouting(texts: Texts) -> np.ndarray:
    """More exclamation and question marks than a third of the words."""
    return 3 * texts.count(_SHOUTS[texts.data]) > _n_words(texts)


def few_letters(texts: Texts) -> np.ndarray:
    """Fewer than two letters per word on average, as in tables of numbers."""
    return texts.count(_LETTERS[texts.data]) < 2 * _n_words(texts)


def odd_word_lengths(texts: Texts) -> np.ndarray:
    """Words of fewer than three or more than ten characters on average."""
    characters, n = texts.count(~SPACE[texts.data] & ~_LATER_BYTES[texts.data]), _n_words(texts)
    return (characters < 3 * n) | (characters > 10 * n)


def many_wordless(texts: Texts) -> np.ndarray:
    """More than a fifth of the words hold no letter; every character beyond
    U+00BF counts as one."""
    starts, ends = texts.words()
    letters = np.concatenate([[0], np.cumsum(_LETTERS[texts.data])])
    owner = texts.text_of(starts)
    return (5 * np.bincount(owner[letters[ends] == letters[starts]], minlength=texts.n)
            > np.bincount(owner, minlength=texts.n))


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every line that holds a word, without the white
    space around it."""
    word_starts, word_ends = texts.words()
    starts, ends = texts.runs(texts.data != ord("\n"))
    first, after = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    worded = after > first
    return word_starts[first[worded]], word_ends[after[worded] - 1]


def _share_of_lines(texts: Texts, starts: np.ndarray, marked: np.ndarray, percent: int) -> np.ndarray:
    """Texts of enough lines of which more than ``percent`` are marked."""
    owner = texts.text_of(starts)
    n = np.bincount(owner, minlength=texts.n)
    return (n >= LEAST_LINES) & (100 * np.bincount(owner[marked], minlength=texts.n) > percent * n)


def _holds(texts: Texts, at: np.ndarray, mark: str) -> np.ndarray:
    """Whether ``mark`` stands at each position."""
    found = np.ones(len(at), bool)
    for k, byte in enumerate(mark.encode()):
        place = np.clip(at + k, 0, len(texts.data) - 1)
        found &= (place == at + k) & (texts.data[place] == byte)
    return found


def bare_list(texts: Texts) -> np.ndarray:
    """More than nine of ten lines begin with a list mark."""
    starts, _ = _lines(texts)
    return _share_of_lines(texts, starts, np.any([_holds(texts, starts, mark) for mark in "-*\u2022"], axis=0), 90)


def cut_off_lines(texts: Texts) -> np.ndarray:
    """More than three of ten lines end in an ellipsis, as in teasers."""
    starts, ends = _lines(texts)
    return _share_of_lines(texts, starts, _holds(texts, ends - 3, "...") | _holds(texts, ends - 3, "\u2026"), 30)


def repeated_lines(texts: Texts) -> np.ndarray:
    """More than half of the lines equal an earlier one."""
    starts, ends = _lines(texts)
    salt = scramble(texts.text_of(starts).astype(np.uint64) + np.uint64(1))
    return _share_of_lines(texts, starts, _occurs_again(Fingerprints(texts.data).of(starts, ends) ^ salt)[1], 50)


RULES: dict[str, Rule] = {
    "many_symbols": many_symbols, "mostly_capitals": mostly_capitals, "mostly_shouting": mostly_shouting,
    "few_letters": few_letters, "odd_word_lengths": odd_word_lengths, "many_wordless": many_wordless,
    "bare_list": bare_list, "cut_off_lines": cut_off_lines, "repeated_lines": repeated_lines}


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of
    the text, ``n_repeat_words`` the words inside three-word windows that
    occur at least twice in it.
    """
    starts, ends = texts.words()
    owner, prints = texts.text_of(starts), Fingerprints(texts.data)
    visible = ~SPACE[texts.data] & (texts.data & 0xC0 != 0x80)  # the first byte of each code point

    salt = scramble(owner.astype(np.uint64) + np.uint64(1))
    seen, first = windows(prints.of(starts, ends), owner, 3)
    repeated = first[_occurs_again(seen ^ salt[first])[0]]
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[repeated + k] = True

    line_starts, line_ends = texts.runs(texts.data != ord("\n"))
    words_before = np.searchsorted(starts, line_starts)
    worded = np.searchsorted(starts, line_ends) > words_before
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_owner = texts.text_of(line_starts)
    later = _occurs_again(prints.of(line_starts, line_ends)
                          ^ scramble(line_owner.astype(np.uint64) + np.uint64(1)))[1]
    return {
        "n_words": np.bincount(owner, minlength=texts.n),
        "word_chars": texts.count(visible),
        "n_symbols": texts.count(_SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(line_owner[later], minlength=texts.n),
        "n_repeat_words": np.bincount(owner[covered], minlength=texts.n),
    }


def _occurs_again(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the values that occur at least twice, and of all but the
    first occurrence of each."""
    order = np.argsort(values, kind="stable")
    same = np.zeros(len(values) + 1, bool)
    same[1:-1] = values[order][1:] == values[order][:-1]
    again, later = np.zeros(len(values), bool), np.zeros(len(values), bool)
    again[order], later[order] = same[1:] | same[:-1], same[:-1]
    return again, later


def rule_order(df: DataFrame, column: str, rules: dict[str, Rule], sample_rows: int) -> list[str]:
    """The rules by rejections per second, measured inside one task on at
    most ``sample_rows`` texts; only one small row per rule is collected."""

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column):
            texts = Texts(batch.column(column))
            for name, rule in rules.items():
                began = time.perf_counter()
                rejected = int(rule(texts).sum())
                yield pa.RecordBatch.from_pydict(
                    {"rule": [name], "rejected": [rejected], "seconds": [time.perf_counter() - began]})

    measured = (df.select(column).limit(sample_rows)
                .mapInArrow(trial, "rule string, rejected long, seconds double")
                .groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("gain")).collect())
    gain = {row["rule"]: row["gain"] or 0.0 for row in measured}
    return sorted(rules, key=lambda name: -gain.get(name, 0.0))


def quality_cascade(df: DataFrame, column: str = "text", key: str = "doc_id",
                    rules: dict[str, Rule] | None = None, min_words: int = 50,
                    max_repeat_percent: int = 50, sample_rows: int = 500) -> DataFrame:
    """The counts of ``measure`` for every text, and whether it is kept.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with
    more than ``max_repeat_percent`` repeated words; the cascade judges the
    others, and ``rejected_by`` names the first of ``rules`` that rejects a
    text, whichever of them ran first.  A null or empty text has no words
    and fails; an empty table gives no rows;
    repeated rows are judged one by one; other columns are ignored.
    """
    rules = RULES if rules is None else rules
    order, declared = rule_order(df, column, rules, sample_rows), list(rules)
    untried_after = {name: {by for by in declared[k + 1:] if order.index(by) < order.index(name)}
                     for k, name in enumerate(declared)}

    def chosen(batch: pa.RecordBatch, rows: np.ndarray) -> Texts:
        return Texts(batch.column(column).take(pa.array(rows)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column):
            texts = Texts(batch.column(column))
            counts = measure(texts)
            failed = ((counts["n_words"] < min_words)
                      | (100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]))
            alive, stopped_by = np.flatnonzero(~failed), np.full(texts.n, None, object)
            for name in order:
                if not len(alive):
                    break
                rejected = rules[name](chosen(batch, alive))
                stopped_by[alive[rejected]] = name
                alive = alive[~rejected]
            for name in rules:  # only rejected texts meet the rules that come before the one that stopped them
                untried = np.flatnonzero([by in untried_after[name] for by in stopped_by])
                if len(untried):
                    stopped_by[untried[rules[name](chosen(batch, untried))]] = name
            kept = np.zeros(texts.n, bool)
            kept[alive] = True
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), *(pa.array(v, pa.int64()) for v in counts.values()),
                 pa.array(failed), pa.array(kept), pa.array(stopped_by, pa.string())],
                [key, *counts, "base_failed", "kept", "rejected_by"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, column).mapInArrow(
        judge, f"`{key}` {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, base_failed boolean, kept boolean, rejected_by string")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_cascade(spark.read.parquet(f"{sf_dir}/documents.parquet"))
