"""Readers and writers: topics, exported logs, delimited files, console and snapshots."""
