"""Readers and writers: landing lines, partitioned tables, the dimension store,
declared tables and JSON export."""
