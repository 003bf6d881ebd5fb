"""Readers and writers for the placement log and its dimension tables."""

from canvasflow.sources.schemas import RAW_PLACEMENT_SCHEMA, TYPED_PLACEMENT_SCHEMA
from canvasflow.sources.tables import (
    read_canvas_phases,
    read_palette,
    read_placements,
    read_placements_csv,
    read_regions,
    table_path,
)

__all__ = [
    "RAW_PLACEMENT_SCHEMA", "TYPED_PLACEMENT_SCHEMA", "table_path", "read_placements",
    "read_placements_csv", "read_regions", "read_palette", "read_canvas_phases",
]
