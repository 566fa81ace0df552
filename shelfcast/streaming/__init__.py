"""Streaming jobs that incrementally update stored tables.

Sales can arrive months late and must still be counted, so no job sets a watermark. Aggregates that
grow with the assortment live in the stored tables rather than in streaming state, which could never
be evicted. Each micro-batch appends only the rows it changes.

On restart, Spark replays the interrupted micro-batch from its checkpoint. Each table commits the
batch id atomically with its rows and skips batches it has already applied, so no row is lost or
duplicated.
"""
