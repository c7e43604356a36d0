"""Batch jobs that write and maintain stored tables. Each is safe to rerun or restart after an interruption."""
