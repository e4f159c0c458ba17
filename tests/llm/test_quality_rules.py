"""Tests for base counts against SQL, and for divergence rules on clean and corrupted texts."""

import math
import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm.corpus import read_table
from starloom.llm.quality_rules import BASE_COUNTS_SQL, LanguageReference, QualityRules
from starloom.llm.queries import quality_rule_results
from starloom.runtime import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_runs_in_the_jvm,
    collect_by_key,
    make_documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows

RULES = QualityRules()


def assert_counts_match_sql(result, docs):
    with duckdb.connect() as conn:
        conn.register("documents", docs.select("doc_id", "text").toArrow())
        expected = pa.table(conn.sql(BASE_COUNTS_SQL).arrow())
    assert_same_rows(result.select(*expected.column_names), expected)


def jensen_shannon_distance(first, second):
    def kl_to_mixture(distribution):
        return sum(
            p * math.log2(2 * p / (a + b))
            for p, a, b in zip(distribution, first, second, strict=True)
            if p
        )

    return math.sqrt((kl_to_mixture(first) + kl_to_mixture(second)) / 2)


def test_counts_and_pass_rates_on_generated_documents(spark, sample):
    result = quality_rule_results(spark, sample)
    assert_runs_in_the_jvm(result)
    result = materialize(result)
    assert_counts_match_sql(result, read_table(spark, sample, "documents"))
    labeled_df = result.filter("NOT base_failed").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1


def test_edge_case_rows_and_base_rule_boundaries(either_spark):
    filler = [f"w{index}" for index in range(200_000)]
    repeated_ngram = "a b c d e - a b c d e "
    boundary_texts = [
        " ".join(filler[:9]),
        " ".join(filler[:10]),
        repeated_ngram + " ".join(filler[:38]),
    ]
    boundary_texts += [
        repeated_ngram + " ".join(filler[:39]),
        "x x x x x x",
        "l\n \n \nl\nl \nl",
        " ".join(filler),
    ]
    docs = with_clashing_columns(
        make_documents(either_spark, [*boundary_texts, *EDGE_CASE_TEXTS])
    )
    result = RULES.assess(docs, RULES.learn_references(docs))
    assert_counts_match_sql(result, docs)
    rows_by_id = collect_by_key(result)
    assert [rows_by_id[index].kept for index in range(4)] == [False, True, False, True]
    assert (rows_by_id[4].n_repeat_words, rows_by_id[5].n_dup_lines) == (6, 2)


def test_distances_use_nearest_reference(spark):
    near_reference = LanguageReference(
        "en", [0.7, 0.1, 0.05, 0.05, 0.1, 0.0], {"the": 0.2, "of": 0.1, "a": 0.1}
    )
    far_reference = LanguageReference("xx", [0.0, 0.0, 0.0, 0.0, 0.0, 1.0], {"zz": 0.9})
    rules = QualityRules(character_test_min_chars=1, word_test_min_words=1)
    row = rules.assess(
        make_documents(spark, ["The top of the 7#, +"]), [far_reference, near_reference]
    ).first()
    char_distribution = [count / 15 for count in (10, 1, 1, 1, 1, 1)]
    assert row.character_distance == pytest.approx(
        jensen_shannon_distance(char_distribution, near_reference.characters)
    )
    assert row.word_distance == pytest.approx(
        jensen_shannon_distance(
            [2 / 6, 1 / 6, 0, 2 / 6, 1 / 6], [0.2, 0.1, 0.1, 0, 0.6]
        )
    )


def test_drops_corrupted_texts_but_keeps_short_and_foreign_texts(spark):
    rng = random.Random(0)
    clean = [generate_prose(rng, 200) for _ in range(30)]
    # Synthetic low-quality texts: all caps, symbol-heavy, and missing the language's common words.
    corrupted = [
        clean[0].upper(),
        clean[1].replace(" ", "### "),
        generate_prose(rng, 200, "uvwxyzqjk"),
    ]
    docs = make_documents(spark, [*clean, generate_prose(rng, 12).upper(), *corrupted])
    foreign_docs = make_documents(
        spark, {-1: generate_prose(rng, 200, "абвгдежзик")}
    ).withColumn("lang", F.lit("ru"))
    null_lang_docs = make_documents(spark, {None: clean[2]}).withColumn(
        "lang", F.lit(None).cast("string")
    )
    docs = with_clashing_columns(
        docs.union(foreign_docs).union(null_lang_docs).union(null_lang_docs)
    )
    filtered_df = RULES.keep(docs, RULES.learn_references(docs))
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id in [None, None, *range(-1, 31)]],
    )


def test_word_rule_applies_to_smallest_of_over_a_thousand_languages(spark):
    rng = random.Random(1)
    clean_docs = make_documents(
        spark, [generate_prose(rng, 60) for _ in range(RULES.min_reference_texts)]
    )
    languages_df = spark.range(1001).select(
        F.format_string("l%04d", "id").alias("lang")
    )
    references = RULES.learn_references(languages_df.crossJoin(clean_docs.drop("lang")))
    assert len(references) == 1001
    # The second synthetic text has none of the common words, so only the word rule rejects it.
    docs = make_documents(
        spark, [generate_prose(rng, 200), generate_prose(rng, 200, "uvwxyzqjk")]
    )
    rows_by_id = collect_by_key(
        RULES.assess(docs.withColumn("lang", F.lit("l1000")), references)
    )
    assert rows_by_id[1].character_distance <= RULES.max_character_distance
    assert (rows_by_id[0].kept, rows_by_id[1].kept) == (True, False)


def test_empty_input(spark):
    docs = make_documents(spark, [])
    assert RULES.assess(docs, RULES.learn_references(docs)).isEmpty()
