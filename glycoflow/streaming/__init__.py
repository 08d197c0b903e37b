"""Structured Streaming ingest of glucose export lines and accelerometer uploads."""
