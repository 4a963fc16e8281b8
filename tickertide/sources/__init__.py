"""Readers and writers: landed tables, message topics, CSV files and sinks."""
