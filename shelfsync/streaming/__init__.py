"""Structured Streaming jobs over landed pages as they arrive.

Each job reads the pages table as a file stream in arrival order, keeps its progress
and state in a checkpoint under the shared checkpoint folder, and writes through
``foreachBatch`` sinks that are idempotent: every write either replaces rows by key or
replaces the partition of its own batch id, so a replayed batch leaves the same
tables behind. Copies of a page that land again are dropped with a stateful
``dropDuplicates`` on ``page_id``.
"""
