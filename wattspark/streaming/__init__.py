"""Structured Streaming jobs: ingest, running totals and threshold alerts."""
