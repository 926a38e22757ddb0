"""The batch job's command line publishes every dataset and prints its rows."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from conftest import data_dir

from shopflow.plans.publish import JOB_DATASETS

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_command_line_runs_the_job():
    out = os.path.join(tempfile.mkdtemp(prefix="shopflow-cli-"), "published")
    env = dict(os.environ, PYTHONPATH=ROOT)
    done = subprocess.run(
        [sys.executable, "-m", "shopflow", data_dir("sf0.001"), out],
        capture_output=True,
        text=True,
        env=env,
        timeout=900,
        cwd=ROOT,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    rows = dict(line.split("\t") for line in done.stdout.strip().splitlines() if "\t" in line)
    assert set(rows) == set(JOB_DATASETS)
    assert int(rows["orders_enriched"]) > 0
    assert os.path.isdir(os.path.join(out, "summary", "customer_country_rank"))
