"""Readers and writers: archive tables, raw JSON snapshots, layers and exports."""

from airstrata.sources.tables import (
    read_fetch_attempts,
    read_layer,
    read_locations,
    read_palette,
    read_raw_json,
    read_snapshots,
    read_table,
)

__all__ = [
    "read_fetch_attempts",
    "read_layer",
    "read_locations",
    "read_palette",
    "read_raw_json",
    "read_snapshots",
    "read_table",
]
