"""Loading the live log batch by batch, and keeping its hourly reports up to date."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from canvasflow.plans import live
from canvasflow.session import scratch_path
from canvasflow.sources.tables import read_live_placements
from tests.conftest import assert_same_rows, duck_rows, scale_folder


@pytest.mark.parametrize("scale, order", [("odd", [2, 0, 0, 1, 2]), ("sf0.01", [1, 0, 2])])
def test_batches_in_any_order(spark, scale, order):
    folder = scale_folder(scale)
    lines = read_live_placements(spark, folder)
    table = live.LivePlacements(scratch_path(spark, "test-live"))
    for batch in order:
        table.load(lines.where(F.col("delivery_id") % 3 == batch))
    assert_same_rows(table.clean.read(spark), duck_rows(folder, live.MERGED_LIVE_SQL))
    copies = table.clean.read(spark).unionByName(table.quarantine.read(spark)).agg(F.sum("copies")).first()[0]
    assert copies == lines.count()
    assert table.quarantine.read(spark).where("ts <= received_at OR ts IS NULL").count() == 0


def test_rerun_after_a_stop(spark, small, monkeypatch):
    """A run that ends after the lines are stored, but before the placements are, is completed by the next."""
    lines = read_live_placements(spark, small)
    table = live.LivePlacements(scratch_path(spark, "test-live"))
    table.load(lines.where("delivery_id % 2 = 0"))
    with monkeypatch.context() as patch:
        patch.setattr(table.clean, "write", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            table.load(lines.where("delivery_id % 2 = 1"))
    table.load(lines.where("delivery_id % 2 = 1"))
    assert_same_rows(table.clean.read(spark), duck_rows(small, live.MERGED_LIVE_SQL))


def _published(spark, path):
    return spark.read.schema(live.DAY_REPORT_SCHEMA).parquet(path).select("date", "hour", "placements")


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_reports_count_every_line_once(spark, scale):
    folder = scale_folder(scale)
    lines = read_live_placements(spark, folder)
    path = os.path.join(scratch_path(spark, "test-days"), "days")
    since, end = "2025-09-14 06:00:00", "2025-12-31 00:00:00"
    live.update_day_reports(lines, path, since)
    before = {f: os.path.getmtime(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("date=")}
    changed = live.update_day_reports(lines.where(F.col("received_at") >= F.lit(since).cast("timestamp")), path, end)
    assert_same_rows(changed, duck_rows(folder, live.DAY_REPORT_CHANGES_SQL))
    dates = {f"date={r.date}" for r in changed.collect()}
    assert all(os.path.getmtime(os.path.join(path, f)) == t for f, t in before.items() if f not in dates)
    once = [tuple(r) for r in _published(spark, path).collect()]
    assert live.update_day_reports(lines, path, end).count() == 0
    whole = os.path.join(scratch_path(spark, "test-days"), "days")
    live.update_day_reports(lines, whole, end)
    for other in (path, whole):
        assert_same_rows(_published(spark, other), once)
