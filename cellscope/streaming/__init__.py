"""Incremental versions of the main aggregates as Structured Streaming queries.

Records arrive as files in a folder, in any order and however late.  Presence
and stays are stored by batch and merged when read; for the other queries Spark's
state store keeps what must be remembered between micro-batches.  The checkpoint makes a restart resume where the last
committed batch ended.  Results go to a change log written by
``foreachBatch`` into one folder per batch id, so a batch that is replayed
after a failure replaces its own output instead of adding to it.
"""
