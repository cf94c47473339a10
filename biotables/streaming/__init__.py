"""Structured Streaming jobs that keep published tables current as data lands.

Each job handles a micro-batch in ``foreachBatch``: the batch's outputs are
written to partitions keyed by the batch id (or to the partitions of the
workbooks / submission buckets it touches) with dynamic partition overwrite,
so a batch replayed after a restart replaces exactly what it wrote before.
"""
