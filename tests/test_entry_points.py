"""Tests for the CLI and the README examples."""

import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from featurewatch.cli import find_jobs, main


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(find_jobs())
    assert all(line.endswith((".", '"')) for line in lines)


def test_run_writes_output_and_fails_if_path_exists(spark, tiny_dir, tmp_path):
    arguments = ["run", "top_k", "--data", tiny_dir, "--output", f"{tmp_path}/result"]
    main(arguments)
    assert spark.read.parquet(f"{tmp_path}/result").count() == 10
    with pytest.raises(AnalysisException, match="already exists"):
        main(arguments)


def test_readme_examples_run(spark, tiny_dir, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    namespace = {"data": tiny_dir, "work": str(tmp_path)}
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert namespace["selection"].confirmed == ["debt_ratio", "credit_score"]
    assert list(namespace["shares"].store.load_ids) == ["initial", "batch-0"]
