"""Structured Streaming jobs: landing pages, upserting current rows and running mortality.

Each job reads a folder of Parquet files as a stream, handles every
micro-batch with ``foreachBatch`` through idempotent writes, and keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off
and a replayed micro-batch changes nothing.
"""
