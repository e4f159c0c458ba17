"""Corpus preprocessing pipeline: filter, deduplicate, mix sources and tokenize raw documents.

Each stage takes the Spark session, the output of the previous stage and the input table directory.
All stages except the last preserve the input columns. See the operator docstrings for how nulls
and duplicate rows are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.bpe import encode_documents
from starloom.llm.corpus import read_table, tokenizer_file, workspace
from starloom.llm.jaccard.join import drop_near_duplicates
from starloom.llm.language_id import filter_by_language_score, train_language_filters
from starloom.llm.mixing import mix_sources, tempered_weights
from starloom.llm.quality_rules import QualityRules
from starloom.llm.queries import WORD_VOCABULARY
from starloom.runtime import materialize, repartition_if_small


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, very short, repetitive or unlike any language in the corpus."""
    docs = repartition_if_small(docs, "doc_id")
    rules = QualityRules()
    return rules.keep(docs, rules.learn_references(docs))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or match none of the languages declared in the input."""
    docs = repartition_if_small(docs, "doc_id")
    return filter_by_language_score(docs, train_language_filters(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID per near-duplicate group."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave sources, weighted by the square root of their size, until one is exhausted."""
    return mix_sources(docs, tempered_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its token IDs and decoded text."""
    return encode_documents(docs, tokenizer_file(WORD_VOCABULARY), decoded=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as scratch:
        for _, stage in intermediate_stages:
            stage_input, docs = docs, scratch.keep(stage(spark, docs, sf_dir))
            scratch.release(stage_input)
        return materialize(final_stage(spark, docs, sf_dir))
