"""Readers: CSV scans, export-line ingest, synthetic incidents and loading."""
