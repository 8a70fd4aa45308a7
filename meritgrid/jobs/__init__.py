"""Batch jobs that run Spark actions and write tables. Each is safe to rerun after an interruption at any point."""
