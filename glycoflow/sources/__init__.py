"""Readers for the raw study tables and the cleaning steps applied at ingest."""
