"""From raw documents to packed training sequences.

Each stage takes and returns whole tables.  ``run`` writes every stage's
result as parquet in the shared folder before the next one starts, so a lost
executor never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwash.llm import language, mixing, packing, personal, similarity
from tripwash.llm.texts import written


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date after a stage changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised: those without
    text or without any letter.

    Languages are learnt from the labels in ``lang``.  Where no text has one,
    there is nothing to tell languages apart by, and every document with a
    letter stays.
    """
    model = language.fit_languages(docs)
    if not model:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    plain = docs.toDF(*(f"column_{k}" for k in range(len(docs.columns))))  # any column names may occur in docs
    found = language.identify_languages(plain, model, f"column_{docs.columns.index('text')}",
                                        keep=tuple(plain.columns))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(plain.columns).toDF(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    first = (similarity.similar_documents(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .select(F.col("doc_id").alias("first")).distinct())
    return (docs.join(first, docs["doc_id"].eqNullSafe(first["first"]), "left_semi")
            .dropDuplicates(["doc_id", "text"]))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; every document stays."""
    return _with_length(personal.find_personal_data(docs, redact=True).select(docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or cut back sources to their target weights."""
    return _with_length(mixing.repeat_texts(mixing.mix_sources(docs, row="row")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into pieces and pack them into sequences."""
    return packing.pack_documents(docs, packing.read_ranks())


STAGES = [("language", known_language), ("near_copies", one_of_each), ("personal_data", without_personal_data),
          ("mixing", mixed_sources), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
