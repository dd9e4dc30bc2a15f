"""Grouping spelling variants of the words of a corpus.

Two words are near if one edit apart.  One edit leaves either the first or
the last half of a word untouched, so near words share a half.  Words that do are
brought together, and each such group is searched through a bidirectional
index: the shared half must match, the rest may hold one error.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwash.llm.texts import slices, written
from tripwash.llm.word_index import near_words

WORDS_PER_TASK = 50_000
GROUP_WORDS = 20_000
COUNTED_WORDS = 300_000


def count_words(df: DataFrame, text: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """(word, n) for the runs of letters A-Z, a-z and U+00C0 to U+00FF with at
    least ``shortest`` letters and ``least`` occurrences; A-Z count as a-z."""
    letters = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % shortest)  # in UTF-8

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()).cast(pa.string()),
                                               pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in slices(batches, "text"):
            for value in batch.column("text").cast(pa.large_binary()):
                counts.update(letters.findall((value.as_py() or b"").lower()))  # lowers A-Z alone
            if len(counts) > COUNTED_WORDS:
                yield rows()
                counts.clear()
        yield rows()

    return (df.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _halved(entries: DataFrame) -> DataFrame:
    """Each entry twice: with the edit in the second and in the first half of
    the part that may hold it.  ``band`` is the length of the shorter word of a
    pair, so both words agree where the halves end."""
    half = F.expr("(band - first - last) div 2").cast("int")
    return (entries.withColumn("half", half)
            .withColumn("side", F.explode(F.array(F.lit(0), F.lit(1))))
            .select("word", "n", "band",
                    (F.col("first") + F.when(F.col("side") == 0, F.col("half")).otherwise(0)).alias("first"),
                    (F.col("last") + F.when(F.col("side") == 1, F.col("band") - F.col("first") - F.col("last") - F.col("half"))
                     .otherwise(0)).alias("last")))


def _shared_part() -> Column:
    return F.xxhash64("band", "first", "last", F.expr("left(word, first)"), F.expr("right(word, last)"))


def words_by_shared_part(vocabulary: DataFrame) -> DataFrame:
    """Entries (word, n, first, last, part) such that any two near words have
    entries with an equal ``part``: their first ``first`` and last ``last`` letters agree.

    A part shared by too many words is divided again by halving the letters
    in between.  That ends with one or two free letters, which bounds every group.
    """
    size = F.length("word").cast("int")
    entries = (vocabulary.withColumn("band", F.explode(F.array(size, size - 1)))
               .select("word", "n", "band", F.lit(0).alias("first"), F.lit(0).alias("last")))
    entries = written(_halved(entries).withColumn("part", _shared_part()), "word_parts")
    while True:
        large = (entries.where("band - first - last > 1").groupBy("part").agg(F.count("*").alias("words"))
                 .where(F.col("words") > GROUP_WORDS).select("part"))
        large = written(large, "large_parts")
        if large.isEmpty():
            return entries
        again = _halved(entries.join(large, "part", "left_semi")).withColumn("part", _shared_part())
        entries = written(entries.join(large, "part", "left_anti").unionByName(again), "word_parts")


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Every ordered pair (word, near, near_n) of words one edit apart."""
    entries = words_by_shared_part(vocabulary)
    tasks = entries.count() // WORDS_PER_TASK + 1

    def search(table: pa.Table) -> pa.Table:
        words = table.column("word").combine_chunks().dictionary_encode()
        names, number = words.dictionary, words.indices.to_numpy()
        queries = pa.table({"word": number, "first": table.column("first"), "last": table.column("last")})
        queries = queries.group_by(["word", "first", "last"]).aggregate([])
        a, b = near_words(names, *(queries.column(c).to_numpy().astype("int64") for c in ("word", "first", "last")))
        counts = dict(zip(number.tolist(), table.column("n").to_pylist()))
        return pa.table({"word": names.take(pa.array(a)), "near": names.take(pa.array(b)),
                         "near_n": pa.array([counts[k] for k in b.tolist()], pa.int64())})

    return (entries.groupBy(F.pmod("part", F.lit(tasks)).alias("task"))
            .applyInArrow(search, "word string, near string, near_n long").distinct())


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain from each word over ``form`` ends.

    Every pass doubles the distance that a row looks ahead.  Forms are far more
    frequent than their words, so chains are short and never circular.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = written(roots.join(ahead, "root", "left"), "roots")
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(df: DataFrame, text: str = "text", shortest: int = 6, least: int = 5,
                      times: int = 5) -> DataFrame:
    """One row per frequent word with the spelling that it probably stands for.

    ``n_near`` counts the other frequent words one inserted, deleted or replaced
    letter away.  ``form`` is the most frequent of them (on ties the first in
    code-point order) if it occurs at least ``times`` times as often as the word;
    ``root`` follows forms to the last.  Null and empty texts hold no words,
    repeated rows count as often as they occur, and a table without frequent
    words gives no rows.  Only the text column is read.
    """
    if times < 2:
        raise ValueError("times must be at least 2: otherwise two words could be each other's form")
    vocabulary = written(count_words(df, text, shortest, least), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_pairs(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    accepted = -F.col("best.order") >= times * F.col("n")
    words = written(vocabulary.join(near, "word", "left")
                    .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                            F.when(accepted, F.col("best.near")).alias("form"),
                            F.when(accepted, -F.col("best.order")).alias("form_n")), "word_forms")
    roots = follow_forms(words.where("form IS NOT NULL"))
    return (words.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
