"""Batch jobs that write to the store. Each job is safe to retry after a failure."""
