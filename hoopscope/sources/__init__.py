"""Scans, page extraction and file sinks."""
