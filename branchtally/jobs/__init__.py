"""Batch jobs that write tables. Each is idempotent and can be rerun after an interruption."""
