"""Entry points that run each job and report on a data directory, each a function of ``(spark, data_dir)``.

A plan only wires inputs to a job and reads back the result. Streaming jobs run until all available data is
processed. Output goes to a new directory under ``spark.checkpoint.dir``; the data directory is never modified.
"""

from pyspark.sql import SparkSession

from editlake.sources.lake import Lake
from editlake.sources.scratch import create_output_dir

# Number of micro-batches for plans whose results depend on batching or arrival order.
REPLAY_STEPS = 3


def create_lake(spark: SparkSession, label: str) -> Lake:
    """Create an empty lake for the tables and checkpoints of one run."""
    return Lake.under(spark, create_output_dir(spark, label))
