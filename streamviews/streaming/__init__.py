"""Structured Streaming jobs with durable, restart-safe outputs.

Every job reads its source with a declared schema and processes each
micro-batch with ``foreachBatch`` as ordinary batch DataFrame operations:

* appended outputs are written into a ``batch_id`` partition with dynamic
  partition overwrite, so a batch replayed after a failure replaces its own
  rows and repeats nothing;
* keyed state (current pairs, counts, the newest id) is a versioned Parquet
  table: each batch reads the last committed version and writes the next;
* landed logs drop redelivered copies against the rows already stored, in the
  same date partitions only.

The checkpoint of the streaming query records which input each batch id
covers, so after a stop the job resumes where it left off.
"""
