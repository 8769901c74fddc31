"""The operators applied to the tables ``documents``, ``labels``, ``pages`` and
``embeddings`` of a folder. Each job takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import archives, mixture, quality, secret_scan, tokenizer, url_filter
from keelson.llm.collocations import collocations
from keelson.llm.embedding_duplicates import similar_vectors
from keelson.llm.exact_duplicates import exact_duplicates
from keelson.llm.near_duplicates import near_duplicates
from keelson.llm.repeated_passages import remove_repeated_passages
from keelson.session import new_table_path
from keelson.sources.tables import scan_table

URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block"))
QUALITY_THRESHOLD = 0.7
#: Documents of so many characters and more are the domain of long texts.
LONG_TEXT = 3000
#: Long texts get twice the weight of short ones; languages and sources weigh the same.
SOURCE_WEIGHTS = {("long",): 2.0, ("short",): 1.0}
TOKEN_SHARE = 0.8


def url_verdicts_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Verdict on every page's URL."""
    return url_filter.judge_urls(spark, scan_table(spark, tables_root, "pages"), URL_RULES)


def near_duplicates_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(spark, scan_table(spark, tables_root, "documents"))


def mix_documents(spark: SparkSession, docs: DataFrame, max_epochs: float) -> DataFrame:
    """How often to use each document: domains by weight, then languages, then sources."""
    text = F.coalesce(F.col("text"), F.lit(""))
    levels = {"domain": F.when(F.length(text) >= LONG_TEXT, "long").otherwise("short"),
              "language": F.col("lang"), "source": F.col("source")}
    return mixture.mix_to_weights(spark, docs, levels, F.regexp_count(text, F.lit("[^ \\t-\\r]+")),
                                  SOURCE_WEIGHTS, TOKEN_SHARE, max_epochs)


def source_mixture_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Copies of each document in a corpus mixed to target weights, up to four epochs."""
    return mix_documents(spark, scan_table(spark, tables_root, "documents"), 4.0)


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_scan.scan_secrets(scan_table(spark, tables_root, "documents"))
    base = F.filter("secrets", lambda s: s["kind"] != "novel")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secret_scan.KINDS), F.sha2(_joined_spans(base).cast("binary"), 256).alias("base_sha256"),
                        _joined_spans(F.col("secrets")).alias("spans"))


def quality_scores_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = scan_table(spark, tables_root, "documents")
    model = quality.fit_quality_model(docs, scan_table(spark, tables_root, "labels"))
    scored = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"),
                         quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def similar_vectors_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return similar_vectors(spark, scan_table(spark, tables_root, "embeddings"))


def exact_duplicates_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Groups of documents whose texts differ in white space at most."""
    return exact_duplicates(spark, scan_table(spark, tables_root, "documents"))


def repeated_passages_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Words of every document that repeated passages cover, and a digest of the rest."""
    kept = remove_repeated_passages(spark, scan_table(spark, tables_root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def archive_pages_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back."""
    records = scan_table(spark, tables_root, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    path = new_table_path(spark, "page-archives")
    archives.write_archive(records, archives.find_revisits(spark, records), path, "2025-01-01T00:00:00Z")
    read = archives.read_archive(spark, path)

    def number(column: str) -> Column:
        return F.regexp_extract(column, "^<urn:record:(-?[0-9]+)>$", 1).cast("long")

    stated = F.regexp_replace("payload_digest", "^sha1:", "")
    return read.select(
        number("record_id").alias("page_id"), "payload_bytes",
        F.when(F.col("record_type") == "revisit", stated).otherwise(archives.sha1_base32(F.col("payload")))
        .alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"))


def tokenize_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to.

    The tokenizer file defaults to ``word_bpe_49k.json`` in TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = tokenizer.encode_and_decode(spark, docs, path)
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(written.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def tokens_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Tokenize every document."""
    return tokenize_documents(spark, scan_table(spark, tables_root, "documents"))


def phrase_collocations_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return collocations(spark, scan_table(spark, tables_root, "documents"))
