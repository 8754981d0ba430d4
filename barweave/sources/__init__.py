"""Readers and writers for declared tables, stage files, wide price files and upsert tables."""
