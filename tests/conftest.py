import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from editlake.operators import skew
from editlake.sources.lake import Lake
from tests.builders import LowCardinalityData

# The tests run thousands of tiny jobs, which would otherwise spend most of their time recompiling the same code.
SMALL_JOB_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Without its native library, Hadoop spawns several processes per local checkpoint file. These settings avoid some.
LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    """Create a session with a half-hour UTC offset and a March DST transition to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config(map=SMALL_JOB_CONF | LOCAL_CHECKPOINT_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def crowded() -> LowCardinalityData:
    return LowCardinalityData(seed=1)


@pytest.fixture(scope="session")
def crowded_dir(crowded, tmp_path_factory) -> Path:
    return crowded.write(tmp_path_factory.mktemp("crowded"))


@pytest.fixture
def small_hot_keys(monkeypatch):
    """Lower the hot key threshold to ten rows so that small inputs exercise both the skewed and regular paths."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.under(spark, str(tmp_path / "lake"))
