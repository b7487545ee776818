"""Readers and writers: the feed, landed page files, warehouse snapshots, JDBC."""
