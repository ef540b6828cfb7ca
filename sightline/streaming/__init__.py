"""Structured Streaming versions of the dedup and daily rollups.

Sources are file streams over the raw tables; progress lives in a checkpoint, so a
stopped job restarts where it left off. Results are written by ``foreachBatch`` into
one folder per micro-batch, overwritten when a batch is replayed after a failure, so
each batch lands exactly once; readers resolve the newest version of each key.
"""
