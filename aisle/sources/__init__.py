"""Readers for catalog tables, raw listing shards and the update topic."""

from aisle.sources.tables import read_table, table_path
from aisle.sources.listings import read_listings, read_listings_inferred, read_listing_shards

__all__ = [
    "read_table", "table_path", "read_listings", "read_listings_inferred",
    "read_listing_shards",
]
