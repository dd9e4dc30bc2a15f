"""Language identification by a mixture of languages per document.

Byte trigrams inside words, counted over all labelled texts, give every
language a likelihood for each word.  Expectation-maximisation then estimates
which share of a document's words each language wrote.  Among the nested sets
of its strongest languages, the one with the best penalised likelihood is
kept, so a stray foreign word does not make a document bilingual.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwash.llm.texts import SLICE_BYTES, Texts, slices

FEATURES = 1 << 14
UNKNOWN = "und"


def _trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The trigram around every byte that lies in a word (the byte before,
    itself and the byte after), where each word's trigrams begin, and the
    text of each word."""
    starts, ends = texts.words()
    data = np.concatenate([[32], texts.data, [32]]).astype(np.uint32)
    spread = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B)
              + data[2:] * np.uint32(0xC2B2AE35))
    ids = (spread ^ (spread >> np.uint32(15))) % np.uint32(FEATURES)
    lengths = ends - starts
    begin = np.cumsum(lengths) - lengths
    inside = np.repeat(starts - begin, lengths) + np.arange(lengths.sum())
    return ids[inside], begin, texts.text_of(starts)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Log-probability of every trigram bucket per language, from all rows
    with a non-null label.  The model holds one array of fixed size per
    language, whatever the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, text):
            texts = Texts(batch.column(text))
            ids, begin, owner = _trigrams(texts)
            sizes = np.diff(np.append(begin, len(ids)))
            names, codes = np.unique(np.array(batch.column(lang).to_pylist(), dtype=object).astype(str),
                                     return_inverse=True)
            both = np.repeat(codes[owner], sizes) * FEATURES + ids
            counts = np.bincount(both, minlength=len(names) * FEATURES).reshape(-1, FEATURES)
            for name, row in zip(names, counts):
                totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([name] * len(used), pa.string()), "feature": pa.array(used, pa.int32()),
                 "n": pa.array(row[used], pa.int64())})

    summed = (labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
              .select(F.col(text), F.col(lang).cast("string").alias(lang))
              .mapInArrow(count, "lang string, feature int, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    model = {}
    for name, rows in summed.groupby("lang"):
        counts = np.full(FEATURES, 0.5)
        counts[rows["feature"]] += rows["n"]
        model[str(name)] = np.log(counts / counts.sum()).astype(np.float32)
    return dict(sorted(model.items()))


def _mixture(likelihood: np.ndarray, begin: np.ndarray, allowed: np.ndarray,
             rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over the words of many texts at once.

    ``likelihood`` has a row per language and a column per word, scaled so
    that each word's best language is 1; ``begin`` is the first word of each
    text.  Returns each text's language shares and its log-likelihood.
    """
    sizes = np.diff(np.append(begin, likelihood.shape[1]))
    shares = (allowed / allowed.sum(0)).astype(np.float32)
    for _ in range(rounds):
        weighted = likelihood * np.repeat(shares, sizes, axis=1)
        weighted /= np.maximum(weighted.sum(0), 1e-30)
        shares = np.add.reduceat(weighted, begin, axis=1) / sizes.astype(np.float32)
    total = (likelihood * np.repeat(shares, sizes, axis=1)).sum(0)
    return shares, np.add.reduceat(np.log(np.maximum(total, 1e-30)), begin, dtype=np.float64)


def mixture_shares(likelihood: np.ndarray, begin: np.ndarray, rounds: int = 8,
                   max_languages: int = 4, penalty: float = 3.0) -> np.ndarray:
    """Language shares (a row per language) of each text after choosing its
    set of languages.

    Adding a language to the set must raise the log-likelihood by more than
    ``penalty`` times the logarithm of the number of words.
    """
    sizes = np.diff(np.append(begin, likelihood.shape[1]))
    full, _ = _mixture(likelihood, begin, np.ones((len(likelihood), len(begin))), rounds)
    rank = np.argsort(np.argsort(-full, axis=0, kind="stable"), axis=0)
    best, best_score = np.zeros_like(full), np.full(len(begin), -np.inf)
    open_texts = np.arange(len(begin))
    for size in range(1, min(max_languages, len(full)) + 1):
        if size == 2:  # a second language that wrote almost nothing cannot pay for itself
            open_texts = open_texts[full[:, open_texts].max(0) < 1 - 1 / (sizes[open_texts] + 1)]
        if not len(open_texts):
            break
        chosen = np.zeros(len(begin), bool)
        chosen[open_texts] = True
        words = sizes[open_texts]
        shares, fit = _mixture(likelihood[:, np.repeat(chosen, sizes)], np.cumsum(words) - words,
                               rank[:, open_texts] < size, rounds if size > 1 else 1)
        score = fit - penalty * size * np.log(words + 1)
        better = score > best_score[open_texts]
        open_texts = open_texts[better]
        best[:, open_texts], best_score[open_texts] = shares[:, better], score[better]
    return best


def identify_languages(df: DataFrame, model: dict[str, np.ndarray], text: str = "text",
                       keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The main language of every text, its share, and all languages found.

    Texts that are null or hold no letter get ``und`` and score 0; so does
    every text when the model knows no language.  An empty table gives no
    rows, repeated rows are judged one by one, and ``keep`` names the columns
    that are passed through.
    """
    names = list(model)
    table = np.stack([model[name] for name in names], axis=1) if names else np.zeros((FEATURES, 1), np.float32)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SLICE_BYTES * 4 // max(4, len(names))):
            column = batch.column(text)
            lettered = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
            texts = Texts(column)
            shares = np.zeros((texts.n, table.shape[1]), np.float32)
            ids, begin, owner = _trigrams(texts)
            if len(begin) and names:
                logs = np.add.reduceat(table[ids], begin, axis=0)
                logs -= logs.max(1, keepdims=True)
                with_words, first = np.unique(owner, return_index=True)
                shares[with_words] = mixture_shares(np.ascontiguousarray(np.exp(logs).T), first).T
            shares[~lettered] = 0
            main = shares.argmax(1)
            score = np.clip(shares[np.arange(texts.n), main], 0, 1)
            found = [[names[k] for k in np.argsort(-row, kind="stable") if row[k] > 0] if any(row) else []
                     for row in shares] if names else [[]] * texts.n
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep),
                 pa.array([names[k] if s > 0 else UNKNOWN for k, s in zip(main, score)], pa.string()),
                 pa.array(score, pa.float64()), pa.array(found, pa.list_(pa.string()))],
                [*keep, "lang_pred", "score", "languages"])

    kept = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep)
    return df.select(*dict.fromkeys([*keep, text])).mapInArrow(
        judge, f"{kept}, lang_pred string, score double, languages array<string>")


def held_out(doc_id: str = "doc_id"):
    """Every fifth document by the checksum of its id stays out of the fit."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; the model never sees the
    held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", held_out())
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs, model, keep=("doc_id", "held_out"))
