"""Readers for the warehouse sources: Parquet tables and headed CSV files."""

from talentmart.sources.tables import Sources, read_sources, read_table
from talentmart.sources.csv import csv_ingest

__all__ = ["Sources", "read_sources", "read_table", "csv_ingest"]
