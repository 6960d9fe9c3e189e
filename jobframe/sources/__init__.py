"""Readers and writers: Parquet tables, JSON Lines landing files, scraper CSV."""
