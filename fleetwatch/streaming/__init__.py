"""Structured Streaming jobs: running counters, the drift monitor and service alerts.

Each job writes through ``foreachBatch`` into folders keyed by batch id, so a batch that
is replayed after a restart overwrites its own output and never duplicates it; state
between batches lives either in Spark's state store (RocksDB) or in those folders.
"""
