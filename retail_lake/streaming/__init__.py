"""Structured Streaming versions of the landing, sales and stock jobs.

Every job takes a streaming DataFrame (or a source path), an output location
and a checkpoint location, and returns the started ``StreamingQuery``. The
checkpoint holds source progress and operator state, so a restarted query
neither loses nor repeats rows:

* aggregates run in update mode, and ``foreachBatch`` upserts the changed
  groups' *current* values into day partitions, so replaying an epoch after a
  failure rewrites the same rows;
* appends go to ``(dt, batch)`` partitions overwritten per epoch, or through
  the file sink, whose commit log makes them exactly once.
"""
