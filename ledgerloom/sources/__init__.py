"""Readers for the document-store snapshots, change exports and inbox listings."""

from ledgerloom.sources.tables import (
    COLLECTION_TABLES,
    read_collection,
    read_table,
    register_views,
)

__all__ = ["COLLECTION_TABLES", "read_collection", "read_table", "register_views"]
