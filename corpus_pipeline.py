"""Prepare a training corpus from a table of documents.

Low-quality documents go first, then exact and near duplicates; what is left is
mixed to target weights and tokenized. Every stage is a function of the session,
the documents its predecessor kept and the folder of tables. ``run`` applies all
stages and writes each result, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import jobs, quality
from keelson.llm.exact_duplicates import exact_duplicates
from keelson.llm.near_duplicates import near_duplicates
from keelson.sources.sinks import write_new_table
from keelson.sources.tables import scan_table

#: Documents below this score are rejected. It is lower than the score from which
#: a document counts as good, so that doubtful ones stay.
LEAST_QUALITY = 0.5
ROW_NUMBER = "_row_number"


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents with a number of their own each, in the order of their ids.

    It is the id itself unless ids are missing or repeated.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn(ROW_NUMBER, F.col("doc_id").cast("long"))
    placed = docs.withColumn(ROW_NUMBER, F.monotonically_increasing_id())
    ordered = placed.orderBy(F.col("doc_id").asc_nulls_last(), ROW_NUMBER)
    return write_new_table(spark, ordered.withColumn(ROW_NUMBER, F.monotonically_increasing_id()), "numbered-documents")


def _without(spark: SparkSession, docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Documents but for those that ``find`` returns.

    ``find`` gets the documents with their numbers as ``doc_id``, so rows that share
    an id, or have none, are told apart. What it finds is written first, so that
    Spark knows its size when it joins.
    """
    rows = _numbered(spark, docs)
    dropped = write_new_table(spark, find(rows.withColumn("doc_id", F.col(ROW_NUMBER))).select(
        F.col("doc_id").alias(ROW_NUMBER)), "dropped-documents")
    return rows.join(dropped, ROW_NUMBER, "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality_model(docs, scan_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(model, F.col("text")) >= LEAST_QUALITY)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents whose texts differ in white space at most."""
    return _without(spark, docs, lambda rows: exact_duplicates(spark, rows).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(spark, docs, lambda rows: near_duplicates(spark, rows).where("not kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what the sources' target weights allow, each document once."""
    return _without(spark, docs, lambda rows: jobs.mix_documents(spark, rows, 1.0).where("copies = 0"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token count of each document, and digests of its ids and their decoded text."""
    return jobs.tokenize_documents(spark, docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the last one's table."""
    docs = scan_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_new_table(spark, stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
