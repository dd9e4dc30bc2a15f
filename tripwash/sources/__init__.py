"""Readers and writers: declared schemas, parquet/CSV scans, guarded sinks."""
