"""Readers and writers: staged CSV feeds, source extracts, snapshots and committed appends."""
