"""The command line writes a report and runs the job."""

from __future__ import annotations

import os
import tempfile

from starloader.__main__ import main
from starloader.sources.tables import TableStore


def test_report_and_job(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "daily")
    main(["report", "daily_revenue", "--landing", tables, "--out", out])
    assert spark.read.parquet(out).count() > 0
    wh = tempfile.mkdtemp(prefix="warehouse-")
    main(["job", "--landing", tables, "--warehouse", wh, "--run-id", "cli",
          "--as-of", "2026-01-01T00:00:00"])
    assert TableStore(spark, wh).read("fact_orders").count() > 0
