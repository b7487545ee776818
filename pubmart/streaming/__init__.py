"""Structured Streaming ingest of landed pages into the warehouse."""
