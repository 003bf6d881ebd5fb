"""Hand-made logs covering the edge cases: short and missing fractions, an offset
crossing midnight, empty and invalid times, null keys, odd coordinates, a day
without data and a second month.  All rows are made up for these tests."""

import datetime as dt

import pytest

from canvasflow.plans import canvas as cv
from canvasflow.plans import hourly as h
from canvasflow.plans import rankings as r
from canvasflow.plans import regions as rg
from canvasflow.sources.tables import read_placements_csv

# Made-up placement log.
EDGE_CSV = """timestamp,user_id,pixel_color,coordinate
2022-04-01 12:40:00.125 UTC,u1,#000000,"0,0"
2022-04-01 13:00:00.5 UTC,u1,#FFFFFF,"0,0"
2022-04-02 01:30:00.500 +02:00,u2,#FF4500,"1999,0"
2022-04-02 00:00:00.01 UTC,u2,#000000,"0,0"
2022-04-02 12:15:00.250 UTC,u3,#FFFFFF,"5,7"
2022-04-02 13:05:09 UTC,u3,#FFFFFF,"5,7"
,u1,#000000,"0,0"
not a time,u4,#FF4500,"1999,1999"
2022-04-04 23:59:59.999 UTC,,#FFFFFF,"10,10,12,12"
2022-04-04 23:10:00.100 UTC,u4,,
2022-05-02 00:20:00.200 UTC,u5,#000000,"a,b"
"""


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    (folder / "log.csv").write_text(EDGE_CSV)
    return read_placements_csv(spark, str(folder))


def rows(df, *cols):
    return sorted((tuple(x[c] for c in cols) for x in df.collect()), key=repr)


def test_unparsable_times(edge):
    from canvasflow.operators.prepare import with_time
    assert with_time(edge).where("ts IS NULL").count() == 2


def test_color_frequency(edge):
    got = dict(rows(r.color_frequency(edge), "pixel_color", "count"))
    assert got == {"#000000": 4, "#FFFFFF": 4, "#FF4500": 2, None: 1}


def test_top_pixels_order(edge):
    got = [(x.coordinate, x["count"]) for x in r.top_pixels(edge).orderBy("position").collect()]
    assert got == [("0,0", 4), ("5,7", 2), ("10,10,12,12", 1), ("1999,0", 1), ("1999,1999", 1),
                   ("a,b", 1), (None, 1)]


def test_top_users_order_and_lines(edge):
    got = [(x.user_id, x["count"], x.line) for x in r.top_users(edge).orderBy("position").collect()]
    assert got == [("u1", 3, "u1,3"), ("u2", 2, "u2,2"), ("u3", 2, "u3,2"), ("u4", 2, "u4,2"),
                   ("u5", 1, "u5,1"), (None, 1, None)]


def test_hourly_activity(edge):
    got = rows(h.hourly_activity(edge), "date", "hour", "activity_count")
    d = dt.date
    assert sorted(got, key=repr) == sorted([
        (None, None, 2), (d(2022, 4, 1), 12, 1), (d(2022, 4, 1), 13, 1), (d(2022, 4, 1), 23, 1),
        (d(2022, 4, 2), 0, 1), (d(2022, 4, 2), 12, 1), (d(2022, 4, 2), 13, 1), (d(2022, 4, 4), 23, 2),
        (d(2022, 5, 2), 0, 1)], key=repr)


def test_daily_profile_zero_fill(edge):
    got = h.daily_hour_profile(edge).collect()
    assert len(got) == 96 and sum(x.activity_count for x in got) == 9
    assert sum(1 for x in got if x.activity_count == 0) == 88
    assert dt.date(2022, 4, 3) not in {x.date for x in got}
    assert {x.label for x in got} == {"2022/04/01", "2022/04/02", "2022/04/04", "2022/05/02"}


def test_top_colors_per_hour(edge):
    got = r.top_colors_per_hour(edge).collect()
    assert len(got) == 8 and all(x["count"] == 1 for x in got)


def test_color_time_series(edge):
    got = rows(r.color_time_series(edge), "pixel_color", "hour_index")
    assert got == sorted([("#000000", 24), ("#000000", 744), ("#FFFFFF", 37), ("#FFFFFF", 95)], key=repr)
    with_noon = rows(r.color_time_series(edge, skip_hours=()), "pixel_color", "hour_index")
    assert ("#FFFFFF", 36) in with_noon
    styled = {(x.pixel_color, x.display_color, x.marker) for x in r.color_time_series(edge).collect()}
    assert styled == {("#000000", "#000000", "o"), ("#FFFFFF", "#F8CFC8", "*")}


def test_activity_timeline(edge):
    got = h.activity_timeline(edge).collect()
    assert len(got) == 733 and sum(x.activity_count for x in got) == 9


def test_heatmap(edge):
    got = dict(((x.tile_x, x.tile_y), x["count"]) for x in cv.activity_heatmap(edge, tile=10).collect())
    assert got == {(0, 0): 6, (199, 0): 1, (199, 199): 1}


def test_contested_zones(edge):
    got = dict(((x.tile_x, x.tile_y), x.changes) for x in cv.contested_zones(edge, tile=10).collect())
    assert got[(0, 0)] == 2 and got[(199, 0)] == 0


def test_surviving_pixels(edge):
    assert rows(cv.surviving_pixels(edge), "x", "y") == [(1999, 0), (5, 7)]


def test_region_participation(spark, edge):
    regions = spark.createDataFrame([(1, "corner", 5, 7, 0, 0)], "region_id bigint, region string, x0 int, y0 int, x1 int, y1 int")
    got = rg.region_participation(edge, regions).collect()
    assert [(x.placements, x.users) for x in got] == [(6, 3)]


def _one_hour(spark, counts):
    data = []
    for i, (color, n) in enumerate(counts):
        data += [("2022-04-01 10:00:00 UTC", f"u{i}", color, "1,1")] * n
    return spark.createDataFrame(data, "timestamp string, user_id string, pixel_color string, coordinate string")


def test_rank_ties_keep_all(spark):
    counts = [12, 12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 3, 2]
    df = _one_hour(spark, [(f"#0000{i:02d}", n) for i, n in enumerate(counts)])
    got = r.top_colors_per_hour(df, k=10).collect()
    assert len(got) == 12 and min(x["count"] for x in got) == 3


def test_null_colour_uses_a_rank(spark):
    df = _one_hour(spark, [(None, 11)] + [(f"#0000{i:02d}", 10 - i) for i in range(10)])
    got = r.top_colors_per_hour(df, k=10).collect()
    assert len(got) == 9 and {x["count"] for x in got} == set(range(2, 11))


def test_empty_input_keeps_schema(spark):
    df = spark.createDataFrame([], "timestamp string, user_id string, pixel_color string, coordinate string")
    out = r.top_colors_per_hour(df)
    assert out.count() == 0 and out.columns == ["date", "day", "hour", "pixel_color", "count"]
    assert r.color_time_series(df).count() == 0
