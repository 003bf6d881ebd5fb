"""Sinks and streams: written outputs read back, reruns replace, and streams
resume after a restart with the batch result.  Input rows are made up."""

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from canvasflow.sources.tables import read_placements_csv
from canvasflow.streaming.tables import PartedTable, summed
from tests.conftest import assert_same_rows

HEADER = "timestamp,user_id,pixel_color,coordinate\n"
# Made-up lines: late arrivals, a repeated line, an offset time, a bad time and odd keys.
FILE_A = HEADER + """2022-04-01 12:00:00.100 UTC,u1,#000000,"1,1"
2022-04-01 12:02:00 UTC,u1,#FFFFFF,"1,1"
2022-04-01 12:02:00 UTC,u1,#FFFFFF,"1,1"
2022-04-01 13:30:00.5 +01:00,u2,#FF4500,"1,1"
not a time,u3,#000000,"2,2"
"""
FILE_B = HEADER + """2022-04-01 14:10:00 UTC,u2,#000000,"1,1"
2022-04-01 12:01:00 UTC,u3,#ffffff,"2,2"
2022-04-01 11:59:00 UTC,u1,#000000,"3,4"
2022-04-01 15:00:00 UTC,,#FFFFFF,"1,1"
2022-04-01 12:05:00 UTC,u3,#000000,"2,2"
"""


def _land(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_header_binds_by_name(spark, tmp_path):
    swapped = "coordinate,pixel_color,user_id,timestamp\n\"1,1\",#000000,u1,2022-04-01 12:00:00 UTC\n"
    _land(str(tmp_path / "in"), "a.csv", swapped)
    row = read_placements_csv(spark, str(tmp_path / "in")).first()
    assert (row.timestamp, row.user_id, row.pixel_color, row.coordinate) == (
        "2022-04-01 12:00:00 UTC", "u1", "#000000", "1,1")


SWAPPED = "coordinate,pixel_color,extra,user_id,timestamp\n\"1,1\",#000000,x,u9,2022-04-01 12:00:00 UTC\n"


def test_files_of_one_folder_may_order_columns_differently(spark, tmp_path):
    _land(str(tmp_path / "in"), "a.csv", FILE_A)
    _land(str(tmp_path / "in"), "b.csv", SWAPPED)
    _land(str(tmp_path / "in"), "empty.csv", "")
    rows = read_placements_csv(spark, str(tmp_path / "in")).collect()
    assert len(rows) == 6
    assert ("2022-04-01 12:00:00 UTC", "u9", "#000000", "1,1") in [tuple(r) for r in rows]


def test_a_file_without_a_column_is_an_error(spark, tmp_path):
    _land(str(tmp_path / "in"), "a.csv", FILE_A)
    _land(str(tmp_path / "in"), "b.csv", "timestamp,user_id,pixel_color\n2022-04-01 12:00:00 UTC,u1,#000000\n")
    with pytest.raises(ValueError, match="coordinate"):
        read_placements_csv(spark, str(tmp_path / "in"))


def test_only_touched_parts_are_rewritten_and_a_replay_changes_nothing(spark, tmp_path):
    schema = StructType.fromDDL("pixel_color string, count bigint")
    table = PartedTable(str(tmp_path / "t"), schema, F.substring("pixel_color", 1, 1))

    def add(rows, batch):
        table.update(spark.createDataFrame(rows, schema), batch, summed(["pixel_color"], "count"))

    add([("a1", 1), ("b1", 2)], 0)
    add([("a1", 4), ("a2", 1)], 1)
    add([("a1", 4), ("a2", 1)], 1)
    assert table.versions(spark) == {"a": 1, "b": 0}
    assert table.versions(spark, 1) == {"a": 0, "b": 0}
    assert_same_rows(table.read(spark), [("a1", 5), ("a2", 1), ("b1", 2)])
    add([("a1", 1)], 2)
    assert table.versions(spark) == {"a": 2, "b": 0}
    table.write(spark.createDataFrame([], schema), 3, ["b"])
    assert_same_rows(table.read(spark), [("a1", 6), ("a2", 1)])



def test_a_table_keeps_few_folders_and_its_rows_across_restarts(spark, tmp_path):
    schema = StructType.fromDDL("key string, count bigint")
    path = tmp_path / "t"
    for run in range(2):
        table = PartedTable(str(path), schema, F.col("key"))
        for batch in range(run * 5, run * 5 + 5):
            table.update(spark.createDataFrame([("a", 1), (f"only{batch}", 1)][:1 + (batch == 0)], schema), batch, summed(["key"], "count"))
        # Batch 0 still holds a part that no later batch replaced; each run leaves its last two versions.
        assert len(list(path.glob("v=*"))) == 3 + 2 * run
    assert_same_rows(table.read(spark), [("a", 10), ("only0", 1)])
    # A job stopped while it wrote the index: the batch starts again from the index before it.
    newest = max(path.glob("_index-*"), key=lambda f: json.loads(f.read_text())["batch"])
    newest.write_text(newest.read_text()[:20])
    newest.with_name(f".{newest.name}.crc").unlink()
    assert_same_rows(table.read(spark), [("a", 9), ("only0", 1)])
    table.update(spark.createDataFrame([("a", 1)], schema), 9, summed(["key"], "count"))
    assert_same_rows(table.read(spark), [("a", 10), ("only0", 1)])
    with pytest.raises(ValueError, match="another checkpoint"):
        table.read(spark, before=3)


def _batch(spark, tmp_path):
    folder = str(tmp_path / "batch")
    _land(folder, "a.csv", FILE_A)
    _land(folder, "b.csv", FILE_B)
    return read_placements_csv(spark, folder)


def _as_table(spark, tmp_path):
    """The same made-up lines as a Parquet table folder, for the reference SQL."""
    folder = tmp_path / "tables"
    _batch(spark, tmp_path).write.mode("overwrite").parquet(str(folder / "placements.parquet"))
    return str(folder)
