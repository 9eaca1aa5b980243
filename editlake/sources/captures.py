"""Batch and streaming readers for the landing directory where a capture tool writes raw feed data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editlake.schemas import FEED_CAPTURE
from editlake.sources import storage
from editlake.sources.topic import create_file_stream_reader, read_parquet_stream


@dataclass(frozen=True)
class CaptureFolder:
    """A directory of feed captures, read with the :data:`editlake.schemas.FEED_CAPTURE` schema.

    Files are Parquet with one row per feed read, or raw event text if ``as_text`` is set. In text mode, each file
    is one capture, its modification time is used as ``received_at``, and each directory is one connection.
    """

    spark: SparkSession
    path: str
    as_text: bool = False

    def read(self) -> DataFrame:
        """Read all existing captures as a batch DataFrame."""
        reader = self.spark.read.option("recursiveFileLookup", True)
        if self.as_text:
            return _text_files_to_captures(reader.text(self.path, wholetext=True))
        return reader.schema(FEED_CAPTURE).parquet(self.path)

    def stream(self) -> DataFrame:
        """Read existing and newly arriving captures as a streaming DataFrame."""
        storage.create_dir(self.spark, self.path)
        if self.as_text:
            return _text_files_to_captures(
                create_file_stream_reader(self.spark).text(self.path, wholetext=True)
            )
        return read_parquet_stream(self.spark, self.path, FEED_CAPTURE)


def _text_files_to_captures(files_df: DataFrame) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    return files_df.select(
        F.xxhash64(file_path).alias("capture_id"),
        F.xxhash64(F.regexp_replace(file_path, "[^/]*$", "")).alias("connection_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.make_valid_utf8("value").alias("body"),
    )
