"""Test the jobs on the sample corpus against SQL, brute-force references and held-out labels."""

import hashlib
import html
import re
import runpy

import duckdb
import numpy as np
import pytest
from tests.support import read_rows


def test_job_runs_from_command_line(spark, sample_dir, tmp_path, monkeypatch):
    output_path = str(tmp_path / "texts")
    monkeypatch.setattr(
        "sys.argv",
        ["desktriage.llm", "--output", output_path, "html_extraction", sample_dir],
    )
    runpy.run_module("desktriage.llm", run_name="__main__")
    assert spark.read.parquet(output_path).count() == len(
        read_rows(sample_dir, "pages")
    )
