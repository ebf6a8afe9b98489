"""Batch jobs that modify tables in multiple steps. Each can be rerun to resume after an interruption."""
