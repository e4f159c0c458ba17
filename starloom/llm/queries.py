"""Queries that run the corpus operators on a folder's tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bpe import encode_documents
from starloom.llm.corpus import (
    HELD_OUT_FOLD,
    assign_fold,
    read_documents,
    read_table,
    tokenizer_file,
)
from starloom.llm.cotraining import score_quality
from starloom.llm.fingerprints import cluster_by_edit_distance
from starloom.llm.jaccard.join import jaccard_components
from starloom.llm.language_id import identify_languages, train_language_filters
from starloom.llm.licenses import scan_licenses
from starloom.llm.mixing import schedule_sources, tempered_weights
from starloom.llm.quality_rules import QualityRules
from starloom.llm.token_store import fetch_tokens, read_stored_keys, write_token_store
from starloom.runtime import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard_components(read_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Co-train on the labels of an 80% training split, then score every document."""
    held_out = assign_fold(F.col("doc_id")) == HELD_OUT_FOLD
    labels = read_table(spark, folder, "labels").filter(~held_out)
    return score_quality(read_documents(spark, folder), labels).withColumn(
        "held_out", held_out
    )


def source_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule documents in a mixture that weights each source by the square root of its size."""
    docs = read_table(spark, folder, "documents")
    return schedule_sources(docs, tempered_weights(docs))


def token_store_checksums(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read them back via the index and checksum each."""
    target = target or new_scratch_path(spark, "tokens")
    docs = read_table(spark, folder, "documents")
    write_token_store(docs, target, tokenizer_file(BYTE_VOCABULARY), END_OF_DOCUMENT)
    stored_tokens = fetch_tokens(read_stored_keys(spark, target), target)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_rule_results(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the quality rules on each document, using references learned from the corpus."""
    docs = read_documents(spark, folder)
    rules = QualityRules()
    return rules.assess(docs, rules.learn_references(docs))


def bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, then hash its token ids and decoded text with SHA-256."""
    docs = read_documents(spark, folder)
    return encode_documents(docs, tokenizer_file(WORD_VOCABULARY), decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def edit_distance_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents within a small character edit distance, using their fingerprints."""
    clusters = cluster_by_edit_distance(read_table(spark, folder, "documents"))
    return clusters.withColumn("fingerprint", F.lower(F.hex("fingerprint")))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Train language filters on an 80% split, then predict the language of every document."""
    docs = read_documents(spark, folder)
    held_out = assign_fold(F.col("doc_id")) == HELD_OUT_FOLD
    predictions = identify_languages(
        docs, train_language_filters(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect which of the built-in licenses each document declares."""
    return scan_licenses(read_documents(spark, folder))
