"""Scans, snapshots, replication and loads between a source and a destination."""
