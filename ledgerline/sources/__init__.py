"""Readers and writers: declared-schema table scans, landing, bronze loads, JDBC."""
