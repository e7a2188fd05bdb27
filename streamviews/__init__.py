"""streamviews: continuous analytics over arrival-stamped event tables, on Spark.

The library turns raw event logs (every row carries ``arrival_timestamp`` and
``arrival_seq``) into running aggregates, trailing windows, change feeds,
status timelines, frequency summaries and change exports.  Every operator is
a ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so one
definition serves a historical backfill and, through the jobs in
:mod:`streamviews.streaming`, a live Structured Streaming pipeline.

Package layout:

* :mod:`streamviews.functions` - column expressions (row ids, JSON, time buckets, integer parsing).
* :mod:`streamviews.sources`   - declared schemas, batch/stream readers, durable event logs.
* :mod:`streamviews.operators` - reusable operators (copy removal, trailing windows, ordered scans,
  latest-by-key, timelines, change feeds, frequency summaries, change export).
* :mod:`streamviews.plans`     - the named queries of each domain table.
* :mod:`streamviews.streaming` - micro-batch jobs with durable, restart-safe outputs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
