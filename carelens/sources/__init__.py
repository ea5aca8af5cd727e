"""Readers and writers: landed tables, portal pages, CSV and partitioned sinks."""
