"""A running total kept by Spark's own streaming aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamviews.sources.schemas import schema_of
from streamviews.streaming.jobs import StreamJob
from streamviews.streaming.landing import EventLog
from streamviews.streaming.storage import VersionedTable, path_exists, run_to_end


class RunningTotalJob(StreamJob):
    """Number of records of a stream, each counted once.

    Records land without copies first.  A second stream then reads what
    landed, with a checkpoint of its own, and holds nothing but the total as
    its state, however long the stream is.  It starts only when landing has
    ended well, so it never reads files that landing may still replace."""

    name = "running_total"

    def __init__(self, spark: SparkSession, folder: str, table: str):
        super().__init__(spark, folder)
        self.log = EventLog(spark, self.path("log"), schema_of(table))
        self.total = VersionedTable(spark, self.path("total"), spark.createDataFrame([], "count long").schema)

    def process(self, batch, batch_id):
        self.log.land(batch.select(*self.log.row_schema.fieldNames()), batch_id)

    def run(self, source: DataFrame, timeout_seconds: float | None = None) -> None:
        super().run(source, timeout_seconds)
        if not path_exists(self.spark, self.log.path):
            return
        landed = self.spark.readStream.schema(self.log.schema).parquet(self.log.path)
        query = (
            landed.groupBy().agg(F.count(F.lit(1)).alias("count"))
            .writeStream.outputMode("complete")
            .option("checkpointLocation", self.path("total_checkpoint"))
            .foreachBatch(self.total.write)
            .trigger(availableNow=True)
            .start()
        )
        run_to_end(query, timeout_seconds)

    def current(self) -> DataFrame:
        """One row; 0 before the first record."""
        return self.total.read().agg(F.coalesce(F.max("count"), F.lit(0)).alias("count"))
