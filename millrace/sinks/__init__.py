"""Idempotent sinks: retrying a write does not create duplicate rows."""
