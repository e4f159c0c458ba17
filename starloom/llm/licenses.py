"""Licence detection by canonical text digest, using only DataFrame functions.

Canonicalization follows the SPDX matching guidelines: case, whitespace, punctuation, comment
markers, list numbers and copyright lines are ignored, and equivalent spellings are normalized. The
full text, each paragraph and each line are looked up, so notices inside longer documents are also
detected. Any other difference, even a single word, prevents a match.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import let
from starloom.llm.license_texts import (
    CATEGORIES,
    NOTICE_FORMS,
    TITLE_FORMS,
    WHOLE_TEXT_DIGESTS,
    build_license_catalogue,
)
from starloom.operators.joins import skew_aware_join
from starloom.runtime import materialize_with_metrics

# Ordered from narrowest to widest.
SCOPES = ("line", "paragraph", "text")

MAX_BROADCAST_DIGESTS = 200_000

# Maps each spelling variant to its canonical spelling.
_EQUIVALENT_SPELLINGS = {
    "licenc": "licens",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "favour": "favor",
    "programme": "program",
    "whilst": "while",
    "copyrightowner": "copyrightholder",
    "https": "http",
}

# After any comment markers, a line may start with a copyright statement or a list number. The
# statement needs a symbol or a year, since licence text may wrap just before "copyright".
_COPYRIGHT = r"(?:copyright:?\h*(?:©|\(c\)|\d{4}|[<\[{]y)|©|\(c\)\h*\d{4}).*?(?=all rights reserved|$)"
_LIST_NUMBER = r"\(?(?:\d{1,2}[.)]|[a-z]\))(?=\h)"
_LINE_OPENING = rf"(?md)^[\h#*/;!%<>-]*+(?:{_COPYRIGHT}|{_LIST_NUMBER})"
# Treat "Version 2.0", "v2" and "2" as equivalent.
_VERSION_WORD = r"v(?:ersion|\.)?[\h\r\n]*+(?=\d)"
_IGNORED = rf"{_VERSION_WORD}|\.(?<=\d\.)0(?!\d)|[^\p{{L}}\p{{N}}\n]"

_CATALOGUE_TYPE = """
    array<struct<license: string, category: string, names: array<string>, wordings: array<string>>>
"""


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return built-in licences as ``license``, ``category`` and ``text`` (``digest`` if long)."""
    digest_structs = [
        F.struct(*map(F.lit, (spdx, category, digest)))
        for category, digests in WHOLE_TEXT_DIGESTS.items()
        for spdx, digest in digests.items()
    ]
    digests = spark.range(1, numPartitions=1).select(F.inline(F.array(*digest_structs)))
    digests = digests.toDF("license", "category", "digest")
    return _built_in_texts(spark).unionByName(digests, allowMissingColumns=True)


def _built_in_texts(spark: SparkSession) -> DataFrame:
    """Return one ``(license, category, text)`` row per known wording, title and notice variant."""
    entries = F.from_json(F.lit(json.dumps(build_license_catalogue())), _CATALOGUE_TYPE)
    titled_texts = F.transform(
        "wordings",
        lambda wording: F.transform(
            F.lit(TITLE_FORMS), lambda title: F.concat_ws("\n", title, wording)
        ),
    )
    notices = F.from_json(F.lit(json.dumps(NOTICE_FORMS)), "array<string>")
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(entries))
        .withColumn("name", F.explode("names"))
        .withColumn("form", F.explode(F.concat(F.flatten(titled_texts), notices)))
        .select(
            "license",
            "category",
            F.replace("form", F.lit("{name}"), "name").alias("text"),
        )
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each document against a licence ``catalogue``, by default the built-in one.

    ``catalogue`` has ``license``, ``category`` and a ``text`` or its ``digest``. The result has one
    row per ``doc_id``: the ``digest`` of its canonical text, all ``licenses`` found, and the
    ``license``, ``category`` and ``scope`` of the best match. Matches rank by widest scope, then by
    most restrictive category. If nothing matches, the best match is null and ``licenses`` is empty.

    A null text is treated as empty and matches nothing. Rows with the same id, including null, are
    aggregated, combining their matches and keeping the smallest digest. Other columns are ignored.
    """
    catalogue = built_in_licenses(docs.sparkSession) if catalogue is None else catalogue
    missing_columns = [
        name for name in ("text", "digest") if name not in catalogue.columns
    ]
    catalogue = catalogue.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("string"))
    )
    canonical = _join_lines(_canonicalize_lines(F.col("text")))
    text_digest = let(canonical, lambda text: F.when(text != "", F.sha2(text, 256)))
    digests, metrics = materialize_with_metrics(
        catalogue.select(
            "license", "category", F.coalesce(text_digest, "digest").alias("digest")
        )
        .dropna(subset="digest")
        .distinct(),
        rows=F.count("*"),
    )

    segments = docs.select(
        "doc_id",
        F.inline_outer(let(_canonicalize_lines(F.col("text")), _split_into_scopes)),
    )
    segments = segments.select(
        "doc_id", "scope", F.sha2("canonical", 256).alias("digest")
    )
    if metrics["rows"] <= MAX_BROADCAST_DIGESTS:
        joined = segments.join(F.broadcast(digests), "digest", "left")
    else:
        joined = skew_aware_join(segments, digests, ["digest"], "left")

    is_full_text = F.col("scope") == "text"
    is_match = F.col("license").isNotNull()
    ranked_match = F.struct(
        F.array_position(F.lit([*SCOPES]), F.col("scope")),
        F.array_position(F.lit([*CATEGORIES]), F.col("category")),
        "license",
        "category",
        "scope",
    )
    return (
        joined.filter(is_full_text | is_match)
        .groupBy("doc_id")
        .agg(
            F.min(F.when(is_full_text, F.col("digest"))).alias("digest"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.max(F.when(is_match, ranked_match)).alias("best"),
        )
        .select(
            "doc_id",
            "best.license",
            "best.category",
            "best.scope",
            "licenses",
            "digest",
        )
    )


def _canonicalize_lines(text: Column) -> Column:
    """Normalize text to the letters and digits used for matching, preserving newlines."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _LINE_OPENING, "")
    text = F.regexp_replace(F.replace(text, F.lit(" & "), F.lit(" and ")), _IGNORED, "")
    for variant, canonical in _EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return text


def _join_lines(lines: Column) -> Column:
    """Join canonical lines, dropping "all rights reserved" from a licence's copyright header."""
    joined = F.replace(lines, F.lit("\n"), F.lit(""))
    return F.regexp_replace(joined, "^(.{0,40}?)allrightsreserved(?=.{200})", "$1")


def _split_into_scopes(lines: Column) -> Column:
    """Return ``(scope, canonical)`` structs for the full text, multi-line paragraphs and lines."""

    def tag_with_scope(scope: str, parts: Column) -> Column:
        return F.transform(
            parts,
            lambda part: F.struct(F.lit(scope).alias("scope"), part.alias("canonical")),
        )

    paragraphs = F.filter(
        F.split(lines, "\n\n+"),
        lambda paragraph: paragraph.contains("\n") & (paragraph != lines),
    )
    return F.concat(
        tag_with_scope("text", F.array(_join_lines(lines))),
        tag_with_scope("paragraph", F.transform(paragraphs, _join_lines)),
        tag_with_scope("line", F.array_distinct(F.split(lines, "\n"))),
    )
