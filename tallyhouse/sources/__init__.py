"""Readers for the feed tables, landing files and external databases."""

from tallyhouse.sources.tables import read_table

__all__ = ["read_table"]
