"""Landing folders of files of which some do not fit the declared schema.

Files are a stream of paths, so each is taken once, also across restarts.  A
file's schema is read before its rows: a file that misses a column, has
another type, or is no table at all is set aside whole and listed with the
reason, and the others of its batch land.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from streamviews.streaming.jobs import IngestJob
from streamviews.streaming.storage import append_batch, read_appended

FILES = StructType([StructField("path", StringType()), StructField("fits", BooleanType()), StructField("reason", StringType())])
CHECKED_AT_ONCE = 16


def _plain(kind: str) -> str:
    # Times without a zone are in UTC.
    return "timestamp" if kind == "timestamp_ntz" else kind


def misfit(spark: SparkSession, path: str, schema: StructType) -> str | None:
    """Why a file does not fit ``schema``, or None if it does.  Only the
    file's footer is read."""
    try:
        found = {f.name: _plain(f.dataType.simpleString()) for f in spark.read.parquet(path).schema.fields}
    except Py4JJavaError as e:
        if "CANNOT_READ_FILE_FOOTER" in str(e):
            return "not a Parquet table"
        raise
    wanted = {f.name: _plain(f.dataType.simpleString()) for f in schema.fields}
    faults = [f"column {c} is missing" for c in wanted if c not in found]
    faults += [f"column {c} is {found[c]}, not {wanted[c]}" for c in wanted if c in found and found[c] != wanted[c]]
    faults += [f"column {c} is not declared" for c in found if c not in wanted]
    return "; ".join(faults) or None


class FileIntakeJob(IngestJob):
    """Land the fitting files of a folder into a table's event log."""

    name = "file_intake"

    def take(self, folder: str, files_per_batch: int = 1000) -> None:
        """Land what the folder holds by now.  Files are told by their path
        and never read again."""
        paths = (
            self.spark.readStream.format("binaryFile")
            .schema("path string, modificationTime timestamp, length long, content binary")
            .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files_per_batch).load(folder).select("path")
        )
        self.run(paths)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r.path for r in batch.collect())  # at most files_per_batch
        with ThreadPoolExecutor(CHECKED_AT_ONCE) as pool:
            reasons = list(pool.map(lambda p: misfit(self.spark, p, self.schema), paths))
        fit = [p for p, reason in zip(paths, reasons, strict=True) if reason is None]
        if fit:
            super().process(self.spark.read.schema(self.schema).parquet(*fit), batch_id)
        rows = [(p, reason is None, reason) for p, reason in zip(paths, reasons, strict=True)]
        append_batch(self.spark.createDataFrame(rows, FILES), self.path("files"), batch_id)

    def files(self) -> DataFrame:
        """Every file taken so far, whether it fits, and why not."""
        return read_appended(self.spark, self.path("files"), FILES)

    def days(self) -> DataFrame:
        """Per date in the files' paths: whether its files fit, the records
        that the log holds of it, and why files were set aside."""
        dated = self.files().withColumn("file_date", F.regexp_extract("path", r"\d{4}-\d{2}-\d{2}", 0).try_cast("date"))
        reports = dated.groupBy("file_date").agg(
            F.min("fits").alias("fits"), F.concat_ws("; ", F.sort_array(F.collect_set("reason"))).alias("reason")
        )
        landed = self.log.read().groupBy(F.col("arrival_date").alias("file_date")).agg(F.count("*").alias("records"))
        return reports.join(landed, "file_date", "left").select(
            "file_date", "fits", F.coalesce("records", F.lit(0)).alias("records"), F.nullif("reason", F.lit("")).alias("reason")
        )
