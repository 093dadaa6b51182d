"""Structured Streaming versions of the sales roll-ups and the request jobs.

Sinks are written with ``foreachBatch`` into one folder per micro-batch id,
overwritten when a batch is replayed after a restart, so results are
exactly-once with the query's checkpoint. Readers combine the batch folders.
"""
