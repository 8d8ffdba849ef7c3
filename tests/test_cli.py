"""The command line runs the batch jobs."""

from __future__ import annotations

from etlsmith.__main__ import main
from tests.conftest import data_dir


def test_quality_and_generate(spark, tmp_path, capsys):
    main(["quality", data_dir("sf0.001")])
    assert "distinct_people" in capsys.readouterr().out
    main(["generate", f"file://{tmp_path}/gen", "--rows", "50", "--layout", "json"])
    assert spark.read.json(f"file://{tmp_path}/gen").count() == 50


def test_clean(spark, capsys):
    main(["clean", data_dir("sf0.001")])
    out = capsys.readouterr().out
    assert "network" in out and "priority" in out
