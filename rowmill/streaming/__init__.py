"""Structured Streaming jobs: running totals, event-time windows, de-duplication and enrichment.

Every job reads a streaming DataFrame, keeps its progress and state in a
checkpoint folder, and writes through ``foreachBatch`` into folders named by
batch id, overwriting on replay, so a restarted stream writes each batch once.
"""
