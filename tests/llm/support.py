"""Test helpers and small corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.runtime import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 34 !?",
    "  Two  spaces,\ttabs\r\nand\n\n\nline feeds \n here ",
    "no\u00a0break\u00a0 \u3000 wide\u2003 \u0085 spaces\x1c \x1f end",
    "ÉCOLE İstanbul ΟΔΟΣ straße e\u0301 \u0301x",
    "日本語の文章です。 😀👩‍👩‍👧 \x00 \ufeff",
    "it's they'll 'S <|endoftext|> a<|startoftext|>b \n\n <|endoftext|>\n <|ENDOFTEXT|>",
    "ab" * 3000,
]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "n_shingles component_id digest shingles count score kept label words position row key slot "
    "stream block ids start file n_tokens lang_pred prediction license scope n_words fingerprint"
).split()


def make_documents(
    spark: SparkSession, texts: Iterable[str | None] | dict
) -> DataFrame:
    """Create a documents DataFrame, with sequential IDs unless ``texts`` is keyed by ID."""
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in id_text_pairs
    ]
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal ones. Operators must not read them."""
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("clash")))


def generate_prose(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghilmnoprstu"
) -> str:
    """Generate random sentences, drawing about a third of the words from a few short ones."""
    common_words = [alphabet[i : i + 2] for i in range(8)]
    words = [
        (
            rng.choice(common_words)
            if rng.random() < 1 / 3
            else "".join(rng.choices(alphabet, k=rng.randint(3, 8)))
        )
        for _ in range(n_words)
    ]
    sentences = [" ".join(words[start : start + 12]) for start in range(0, n_words, 12)]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def assert_runs_in_the_jvm(df: DataFrame) -> None:
    """Assert that no operator in the physical plan requires a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        marker in plan for marker in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
