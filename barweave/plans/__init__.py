"""Batch jobs. Each takes input and output paths and writes its results to storage."""
