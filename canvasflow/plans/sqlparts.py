"""Shared fragments of the reference SQL (DuckDB dialect).

``PREPARED_PLACEMENTS`` mirrors ``canvasflow.operators.prepare.prepared``:
the same time, date, hour and pixel rules written independently in SQL.
"""

# Valid placement time: date, time, optional 1-6 digit fraction, blank, UTC or ±HH:MM.
TS_SQL = r"""CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})? (UTC|[+-]\d{2}:\d{2})')
  THEN try_cast(regexp_extract("timestamp", '^(\S+ \S+) ', 1) AS TIMESTAMP)
       - CASE WHEN "timestamp" LIKE '% UTC' THEN INTERVAL 0 MINUTE
              ELSE (CASE WHEN substr("timestamp", -6, 1) = '-' THEN -1 ELSE 1 END)
                   * (CAST(substr("timestamp", -5, 2) AS INTEGER) * 60
                      + CAST(substr("timestamp", -2, 2) AS INTEGER)) * INTERVAL 1 MINUTE END
END"""

_X = r"""try_cast(regexp_extract(coordinate, '^(\d+),(\d+)$', 1) AS INTEGER)"""
_Y = r"""try_cast(regexp_extract(coordinate, '^(\d+),(\d+)$', 2) AS INTEGER)"""
X_SQL = f"CASE WHEN {_X} IS NOT NULL AND {_Y} IS NOT NULL THEN {_X} END"
Y_SQL = f"CASE WHEN {_X} IS NOT NULL AND {_Y} IS NOT NULL THEN {_Y} END"

PREPARED_PLACEMENTS = f"""SELECT *, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(day(ts) AS INTEGER) AS day
FROM (SELECT *, {TS_SQL} AS ts, {X_SQL} AS x, {Y_SQL} AS y FROM placements) AS raw_lines"""

# Lines with a valid time, colour and pixel, in the per-pixel order used for changes and ownership.
PAINTED_LINES = f"""SELECT * FROM ({PREPARED_PLACEMENTS}) AS p
WHERE ts IS NOT NULL AND pixel_color IS NOT NULL AND x IS NOT NULL"""

PIXEL_ORDER = "ts ASC NULLS FIRST, user_id ASC NULLS FIRST, pixel_color ASC NULLS FIRST"
