"""Streaming ingest and incrementally maintained revisit tables."""
