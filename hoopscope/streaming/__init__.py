"""Streaming ingest of raw play rows and live opponent box scores."""
