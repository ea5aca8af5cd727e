"""Preparing text for language models: deduplication, filtering, mixing and tokens.

Each module holds one operator with a general interface on DataFrames and the
job that applies it to a landed table.  Nothing else in the library needs this
subpackage.
"""
