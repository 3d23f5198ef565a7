"""Readers and writers: typed source scans, ingest, JDBC extract, batched appends, sinks."""
