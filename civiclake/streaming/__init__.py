"""Structured Streaming ingest of landed extract lines."""
