"""Pipelines composing the operators, and the whole jobs."""
