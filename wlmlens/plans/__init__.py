"""Runs that combine metrics: snapshots, history, backfills and ingestion."""
