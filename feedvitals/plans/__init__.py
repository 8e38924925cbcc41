"""Batch jobs that maintain persisted tables. Each is idempotent and safe to rerun after an interruption."""
