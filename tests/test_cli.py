"""The command line runs a job over a data folder and writes to the given folder."""

from __future__ import annotations

import os

import pytest

from blotter.__main__ import JOBS, main


def test_job_names():
    assert {"report-export", "model-export", "train-compare", "count-all", "count-types", "reduce"} <= set(JOBS)


def test_count_job_from_command_line(spark, sf0001, scratch, capsys):
    out = os.path.join(scratch, "types")
    main(["count-types", "--data", sf0001, "--out", out])
    assert any(f.startswith("part-") for f in os.listdir(out))
    assert "primary_type" in capsys.readouterr().out


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["no-such-job", "--data", "x"])
