"""Point-in-rectangle lookup of placements against community drawings.

A rectangle test is a non-equi join, which Spark can only run as a nested
loop.  Instead each drawing is expanded to the coarse square tiles it touches
and the placements are equi-joined on tile, then the exact bounds are checked.
Tile numbers stop at ``LAST_TILE`` on both sides of the join: everything beyond
shares the last tile, so an absurd rectangle has no more than
``(LAST_TILE + 1) ** 2`` tiles and no pass over the log is needed to bound it.
The tile list holds numbers only and is broadcast when a count shows it is
small; otherwise Spark shuffles both sides on the tile (AQE splits a hot tile).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TILE = 64
LAST_TILE = 63
BROADCAST_ROW_LIMIT = 1_000_000


def normalized_regions(regions: DataFrame) -> DataFrame:
    """Regions with corners in either order turned into lo/hi bounds."""
    return regions.select(
        "region_id",
        F.least("x0", "x1").alias("rx0"), F.greatest("x0", "x1").alias("rx1"),
        F.least("y0", "y1").alias("ry0"), F.greatest("y0", "y1").alias("ry1"))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting that ``df``, a table of numbers, has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def tile_of(position: str, tile: int = DEFAULT_TILE) -> Column:
    """Number of the tile that holds a pixel position, from 0 to ``LAST_TILE``."""
    return F.greatest(F.lit(0), F.least(F.lit(LAST_TILE), F.floor(F.col(position) / tile).cast("int")))


def region_tiles(regions: DataFrame, tile: int = DEFAULT_TILE) -> DataFrame:
    """One row per (region, tile) it overlaps."""
    return (normalized_regions(regions)
            .withColumn("tx", F.explode(F.sequence(tile_of("rx0", tile), tile_of("rx1", tile))))
            .withColumn("ty", F.explode(F.sequence(tile_of("ry0", tile), tile_of("ry1", tile)))))


def lines_in_regions(pixels: DataFrame, regions: DataFrame, tile: int = DEFAULT_TILE) -> DataFrame:
    """Each line with a pixel, once per region containing it (overlapping regions each count it).

    ``pixels`` must have integer ``x`` and ``y``; the output adds ``region_id``.
    """
    tiles = broadcast_if_small(region_tiles(regions, tile))
    keyed = pixels.withColumn("tx", tile_of("x", tile)).withColumn("ty", tile_of("y", tile))
    joined = keyed.join(tiles, ["tx", "ty"])
    inside = (F.col("x").between(F.col("rx0"), F.col("rx1")) & F.col("y").between(F.col("ry0"), F.col("ry1")))
    return joined.where(inside).drop("tx", "ty", "rx0", "rx1", "ry0", "ry1")
