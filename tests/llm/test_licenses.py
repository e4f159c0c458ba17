"""Tests for license detection on hand-written cases. The copyright holders are fictional."""

import textwrap
from pathlib import Path

import pytest

from starloom.llm import licenses
from starloom.llm.license_texts import (
    RIGHTS_RESERVED,
    WHOLE_TEXT_DIGESTS,
    build_license_catalogue,
)
from starloom.llm.licenses import scan_licenses
from starloom.llm.queries import document_licenses
from starloom.runtime import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_runs_in_the_jvm,
    collect_by_key,
    make_documents,
    with_clashing_columns,
)
from tests.support import read_input

SYSTEM_LICENSES = Path("/usr/share/common-licenses")
LICENSE_TEXTS = {
    entry["license"]: entry["wordings"] for entry in build_license_catalogue()
}
MIT = LICENSE_TEXTS["MIT"][0]
BSD = LICENSE_TEXTS["BSD-3-Clause"][0]
COMMENTED_MIT = textwrap.indent(textwrap.fill(MIT, 37), "# ")

CASES = [
    (
        f"MIT Licence\r\n\r\nCopyright (c) 2031 Example Ltd\r\n{MIT.upper()}",
        "MIT",
        "text",
    ),
    (
        f"© Example\nAll rights reserved.\n{BSD.replace('HOLDER OR', 'OWNER OR')}",
        "BSD-3-Clause",
        "text",
    ),
    (BSD.replace("1. ", "* ").replace("2. ", "(b) "), "BSD-3-Clause", "text"),
    (
        f"import this\n\n# Copyright 2031 Example\n{COMMENTED_MIT}\n\nprint(1)",
        "MIT",
        "paragraph",
    ),
    ("Intro.\n// SPDX-License-Identifier: Apache-2.0\nMore.", "Apache-2.0", "line"),
    ("Intro.\nReleased under the GNU GPL v3", "GPL-3.0", "line"),
    (
        "Released under the MIT License.\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "line",
    ),
    (
        "Intro.\nCopyright 2031 Example Ltd. All rights reserved.",
        RIGHTS_RESERVED,
        "line",
    ),
    (MIT.replace("free of charge", "for a fee"), None, None),
    (f"{MIT}Not for military use.", None, None),
    ("This is not released under the MIT License.", None, None),
    ("Licensed under the Apache License, Version 20.", None, None),
]


def test_matching_ignores_only_cosmetic_differences(either_spark):
    result = scan_licenses(make_documents(either_spark, [text for text, _, _ in CASES]))
    assert_runs_in_the_jvm(result)
    rows_by_id = collect_by_key(result)
    assert [
        (rows_by_id[i].license, rows_by_id[i].scope) for i in range(len(CASES))
    ] == [c[1:] for c in CASES]
    assert (rows_by_id[6].licenses, rows_by_id[6].category) == (
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    )
    assert rows_by_id[1].digest == rows_by_id[2].digest


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the licence texts of Debian"
)
def test_long_licenses_are_matched_by_digest(spark):
    spdx_ids = [spdx for digests in WHOLE_TEXT_DIGESTS.values() for spdx in digests]
    candidate_names = [
        (spdx, spdx.removesuffix(".0"), spdx.split("-")[0]) for spdx in spdx_ids
    ]
    paths = [
        next(filter(Path.exists, map(SYSTEM_LICENSES.joinpath, names)))
        for names in candidate_names
    ]
    texts = [path.read_text(encoding="utf-8") for path in paths]
    reformatted = [
        f"Copyright 2031 Example\n{text.replace('icense', 'ICENCE')}" for text in texts
    ]
    amended = [f"{text} Not for resale." for text in texts]
    rows_by_id = collect_by_key(
        scan_licenses(make_documents(spark, [*texts, *reformatted, *amended]))
    )
    full_text_matches = [
        row.license if row.scope == "text" else None
        for _, row in sorted(rows_by_id.items())
    ]
    assert full_text_matches == [*spdx_ids, *spdx_ids, *[None] * len(spdx_ids)]


def test_digest_only_catalogue(spark):
    docs = make_documents(
        spark, ["For our organisation only.", "FOR OUR ORGANIZATION ONLY", "For all."]
    )
    entry = ("House", "restricted", collect_by_key(scan_licenses(docs))[0].digest)
    catalogue_df = create_literal_df(
        spark, [entry], "license string, category string, digest string"
    )
    rows_by_id = collect_by_key(scan_licenses(docs, catalogue_df))
    assert [rows_by_id[doc_id].license for doc_id in range(3)] == [
        "House",
        "House",
        None,
    ]


def test_detects_mit_notices_in_generated_documents(spark, sample):
    rows_by_id = collect_by_key(document_licenses(spark, sample))
    for row in read_input(sample, "documents"):
        has_notice = "Released under the MIT License." in row["text"].split("\n")
        assert ("MIT" in rows_by_id[row["doc_id"]].licenses) == has_notice


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_custom_catalogue_with_edge_case_rows(
    large_scale_spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", max_broadcast)
    entries = [
        ("House", "restricted", "For our organisation only."),
        ("Blank", "permissive", "--"),
    ]
    catalogue_df = create_literal_df(
        large_scale_spark, entries, "license string, category string, text string"
    )
    texts = {
        -1: "x\n" * 200_000 + "FOR OUR ORGANIZATION, ONLY",
        None: "",
        **dict(enumerate(EDGE_CASE_TEXTS)),
    }
    docs = make_documents(large_scale_spark, texts)
    rows_by_id = collect_by_key(
        scan_licenses(with_clashing_columns(docs.union(docs)), catalogue_df)
    )
    assert {doc_id: row.licenses for doc_id, row in rows_by_id.items()} == {
        doc_id: ["House"] if doc_id == -1 else [] for doc_id in texts
    }


def test_empty_input(spark):
    assert scan_licenses(make_documents(spark, [])).isEmpty()
