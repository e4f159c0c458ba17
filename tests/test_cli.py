"""Tests for the command-line interface."""

import json

import pytest

from starloom.catalog import JOBS
from starloom.cli import main
from tests.support import assert_same_rows


def test_runs_job_from_config_file(spark, tmp_path, target, monkeypatch):
    (tmp_path / "business.jsonl").write_text(
        '{"id": "b", "hours": {"Monday": "9:0-17:0"}}\n'
    )
    column_mapping = {"business_id": "id", "monday": "Monday"}
    source = {
        "path": "${DELIVERY}/business.jsonl",
        "format": "json",
        "names": column_mapping,
    }
    config_path = tmp_path / "sources.json"
    config_path.write_text(json.dumps({"tables": {"raw_business": source}}))
    monkeypatch.setenv("DELIVERY", str(tmp_path))
    output = str(tmp_path / "result")
    main(
        [
            "load_business_dim",
            f"--sources={config_path}",
            f"--target={target}",
            f"--output={output}",
        ]
    )
    result = spark.read.parquet(output).select("business_id", "monday", "friday")
    assert_same_rows(result, [("b", "9:0-17:0", None)])


@pytest.mark.usefixtures("spark")
def test_accepts_job_parameters_as_options_and_prints_result(awkward, capsys):
    main(["top_reviewers_per_year", "--sources", awkward, "--k", "1"])
    rows = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|20")
    ]
    assert rows and all("busy" in row for row in rows)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_invalid_config_reports_error(tmp_path, capsys):
    config_path = tmp_path / "sources.json"
    config_path.write_text(
        json.dumps({"tables": {"raw_tips": {"path": "x", "format": "xml"}}})
    )
    with pytest.raises(SystemExit):
        main(["load_tips", "--sources", str(config_path)])
    assert "format must be one of" in capsys.readouterr().err
