"""How often long user ids and whole logs are sent or written; this decides how large a log a query can take."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from canvasflow.functions.ids import packed_id, unpacked_id
from canvasflow.plans import canvas, hourly, live, regions
from canvasflow.session import scratch_path
from canvasflow.sources.tables import read_live_placements, read_placements, read_regions
from canvasflow.streaming.tables import PartedTable


def exchanges(df) -> list[str]:
    """The keys of every exchange by hash in the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)]


def test_rolling_windows_send_no_user_per_window(spark, tiny):
    keys = exchanges(hourly.rolling_hour_activity(read_placements(spark, tiny)))
    assert [k for k in keys if "user_id" in k] == ["user_id"]


@pytest.fixture
def written(spark, monkeypatch):
    """The column types of every table that is checkpointed."""
    frame, types = type(spark.range(1)), []
    checkpoint = frame.checkpoint

    def noted(df, *args):
        types.append([t for _, t in df.dtypes])
        return checkpoint(df, *args)

    monkeypatch.setattr(frame, "checkpoint", noted)
    return types


def test_repairs_order_the_log_once(spark, tiny):
    found = regions.drawing_repairs(read_placements(spark, tiny), read_regions(spark, tiny))
    assert "x, y" not in exchanges(found)


IDS = 5000


@pytest.fixture(scope="module")
def long_ids(spark, tmp_path_factory):
    """A folder of CSV files whose lines each have a user id of 88 random letters, made up for these tests."""
    folder = str(tmp_path_factory.mktemp("ids") / "placements")
    digest = F.unhex(F.concat(F.sha2(F.col("id").cast("string"), 512), F.lit("00ff")))
    letters = F.regexp_replace(F.base64(digest), r"\s", "").alias("user_id")
    spark.range(0, IDS, 1, 1).select(F.lit("2022-04-01 12:00:00 UTC").alias("timestamp"), letters,
                                     F.lit("#000000").alias("pixel_color"), F.expr("id || ',1'").alias("coordinate")
                                     ).write.option("header", "true").csv(folder)
    return folder


def bytes_per_line(folder) -> float:
    return sum(f.stat().st_size for f in Path(folder).rglob("*.parquet")) / IDS


def test_live_lines_are_sent_by_hour_and_texts(spark, tiny, monkeypatch):
    sent, write = [], PartedTable.write
    monkeypatch.setattr(PartedTable, "write", lambda table, rows, *rest: sent.append(exchanges(rows)) or write(table, rows, *rest))
    live.LivePlacements(scratch_path(spark, "test-live")).load(read_live_placements(spark, tiny))
    assert sent[0] == ["_hour, _slice"]


def test_packed_ids_are_shorter_and_come_back_as_they_were(spark):
    texts = ["ab+/" * 22, "abc", "ab==", "abcd\r\n", "", "\x01é", "aB==", "YQ==", None]  # made up; only some are base64
    rows = spark.createDataFrame([(t,) for t in texts], "id string").withColumn("packed", packed_id("id")).select(
        "id", F.length("packed").alias("size"), unpacked_id("packed").alias("back")).collect()
    assert [row.back for row in rows] == texts and rows[0].size == 67


def test_pairs_that_met_once_are_not_sent(spark, tiny, monkeypatch):
    log = read_placements(spark, tiny)
    found = canvas.user_overwrite_pairs(log)
    assert "_pair" in exchanges(found)
    monkeypatch.setattr(canvas, "PAIR_BUCKETS", 1)  # every pair may have met again
    plain = canvas.overwrites(log).groupBy("victim", "attacker").count()
    rows = sorted(map(tuple, plain.collect()))
    assert rows and sorted(map(tuple, found.collect())) == rows == sorted(map(tuple, canvas.user_overwrite_pairs(log).collect()))


@pytest.fixture
def sent(monkeypatch):
    """The exchanges behind every write to a stream's table."""
    seen, write = [], PartedTable.write
    monkeypatch.setattr(PartedTable, "write", lambda table, rows, *rest: seen.append(exchanges(rows)) or write(table, rows, *rest))
    return seen
