"""Batch jobs that keep stored tables and published files up to date. Each is safe to rerun after an interruption."""
