"""The command-line runner."""

import os

from measureqc.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs()) and all(": " in line for line in listed)


def test_runs_a_job_and_writes_tsv(spark, data_dir, tmp_path):
    out = str(tmp_path / "out")
    assert main(["null_unit_conversions", "--source", os.path.join(data_dir, "sf0.001"),
                 "--output", out, "--format", "tsv"]) == 0
    back = spark.read.option("sep", "\t").option("header", True).csv(out)
    assert back.columns == ["ont_id", "unit_from", "unit_to", "term_specific_scale", "zero_offset"]
    assert back.count() > 0
