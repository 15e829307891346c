"""Batch jobs that move data through the lake. Every job is safe to rerun after a failure."""
