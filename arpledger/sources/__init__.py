"""Readers and writers of the landed tables, capture files and published snapshots."""
