"""Batch jobs that write tables. Jobs that take a batch name are safe to rerun if interrupted."""
