"""Streaming jobs that load Bronze, Silver and Gold from the topic, either together or as individual layers."""

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from editlake.functions.json_text import PARSE_ERROR_FIELD, MALFORMED
from editlake.operators import bronze, silver
from editlake.operators.combine import run_concurrently, union_all
from editlake.operators.gold import GOLD_TABLE_SPECS, GoldTableSpec
from editlake.schemas import BATCH_ID
from editlake.sources.lake import Lake
from editlake.sources.scratch import cached
from editlake.sources.tables import BatchTable
from editlake.streaming.job import StreamJob, evaluate_and_append

_log = logging.getLogger(__name__)


class MedallionLoad(StreamJob):
    """Writes each micro-batch to Bronze, Silver and the four Gold tables.

    Each layer is computed from the files just written for the previous layer, so the topic is fetched once, the
    JSON is parsed once, each Gold table reads only the columns it needs, and nothing depends on an executor's cache.
    A replay resumes at the first incomplete table and stays consistent with Bronze even if the offsets have expired.

    With ``strict``, records that do not match the event schema go to a quarantine table instead of Silver.
    With ``keep_progress``, the metrics logged for each batch are also written to a table.
    """

    name = "load"

    def __init__(
        self, lake: Lake, *, strict: bool = False, keep_progress: bool = False
    ):
        super().__init__(lake)
        self.strict = strict
        self.keep_progress = keep_progress

    def plan(self, source: DataFrame) -> DataFrame:
        return bronze.decode(source)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        if not self.lake.bronze.holds(batch_id) and batch_df.isEmpty():
            return
        self.lake.bronze.append(batch_df, batch_id)
        progress = self._write_silver(batch_id)
        self._write_gold(batch_id)
        progress["duration_ms"] = round(1000 * (time.monotonic() - start_time))
        _log.info(
            "Batch %d written: %s",
            batch_id,
            ", ".join(f"{name}={value}" for name, value in progress.items()),
        )
        if self.keep_progress:
            self._write_progress(batch_id, progress)

    def tables(self) -> Sequence[BatchTable]:
        lake = self.lake
        return [
            lake.bronze,
            lake.silver,
            *map(lake.gold, GOLD_TABLE_SPECS),
            lake.silver_quarantine,
            lake.load_progress,
        ]

    def _write_silver(self, batch_id: int) -> dict[str, int]:
        """Write the batch to Silver and return its total, blank, malformed and dropped bot record counts."""
        observation = Observation()
        parsed_df = bronze.with_event(self.lake.bronze.read_batches([batch_id]))
        dropped_as_bot = (
            bronze.is_bot() & F.col(PARSE_ERROR_FIELD).isNull()
            if self.strict
            else bronze.is_bot()
        )
        count_exprs = [
            F.count("*").alias("records_read"),
            F.count_if(bronze.is_blank_record()).alias("blank_records"),
            F.count_if(F.col(PARSE_ERROR_FIELD) == MALFORMED).alias(
                "malformed_records"
            ),
            F.count_if(dropped_as_bot).alias("bots_dropped"),
        ]
        if not self.strict:
            evaluate_and_append(
                self.lake.silver,
                silver.flatten(parsed_df.observe(observation, *count_exprs)),
                batch_id,
            )
            return dict(observation.get)
        with cached(_drop_valid_raw_json(parsed_df)) as parsed_df:
            _write_with_quarantine(self.lake, parsed_df, batch_id)
            return parsed_df.agg(*count_exprs).first().asDict()

    def _write_gold(self, batch_id: int) -> None:
        edits = self.lake.silver.read_batches([batch_id])

        def write_partials(aggregate: GoldTableSpec) -> None:
            self.lake.gold(aggregate).append(aggregate.compute(edits), batch_id)

        run_concurrently(self.spark, write_partials, GOLD_TABLE_SPECS)

    def _write_progress(self, batch_id: int, progress: dict[str, int]) -> None:
        gold_df = union_all(
            self.lake.gold(aggregate).read_batches([batch_id]).select(BATCH_ID)
            for aggregate in GOLD_TABLE_SPECS
        )
        metrics = {
            **progress,
            "silver_rows": self.lake.silver.read_batches([batch_id]).count(),
        }
        progress_df = gold_df.agg(F.count("*").alias("gold_rows"))
        progress_df = progress_df.withColumns(
            {name: F.lit(value).cast("long") for name, value in metrics.items()}
        )
        self.lake.load_progress.append(progress_df, batch_id)


class BronzeLoad(StreamJob):
    """Loads records into Bronze only, for a lake that just archives the topic."""

    name = "load_bronze"

    def plan(self, source: DataFrame) -> DataFrame:
        return bronze.decode(source)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lake.bronze.append(batch_df, batch_id)

    def tables(self) -> Sequence[BatchTable]:
        return [self.lake.bronze]


class SilverLoad(StreamJob):
    """Loads Silver directly from the topic, for a lake that does not retain raw records."""

    name = "load_silver"

    def plan(self, source: DataFrame) -> DataFrame:
        return silver.edits(bronze.as_text(source))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lake.silver.append(batch_df, batch_id)

    def tables(self) -> Sequence[BatchTable]:
        return [self.lake.silver]


class StrictSilverLoad(StreamJob):
    """Like :class:`SilverLoad`, but quarantines records that are empty, malformed or have type mismatches."""

    name = "load_strict_silver"

    def plan(self, source: DataFrame) -> DataFrame:
        return _drop_valid_raw_json(bronze.with_event(bronze.as_text(source)))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as parsed_df:
            _write_with_quarantine(self.lake, parsed_df, batch_id)

    def tables(self) -> Sequence[BatchTable]:
        return [self.lake.silver, self.lake.silver_quarantine]


class GoldLoad(StreamJob):
    """Incrementally updates a single Gold table directly from the topic.

    No state or watermark is needed: a late record just appends a partial aggregate for an old key.
    """

    def __init__(self, lake: Lake, aggregate: GoldTableSpec):
        super().__init__(lake)
        self.name = f"load_{aggregate.name}"
        self.aggregate = aggregate

    def plan(self, source: DataFrame) -> DataFrame:
        return silver.edits(bronze.as_text(source), self.aggregate.silver_columns)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lake.gold(self.aggregate).append(
            self.aggregate.compute(batch_df), batch_id
        )

    def tables(self) -> Sequence[BatchTable]:
        return [self.lake.gold(self.aggregate)]


def _drop_valid_raw_json(parsed_df: DataFrame) -> DataFrame:
    """Drop the Kafka key and null out valid records' raw JSON to save cache space. Only the quarantine needs raw text."""
    return parsed_df.withColumn(
        "raw_json", F.when(F.col(PARSE_ERROR_FIELD).isNotNull(), F.col("raw_json"))
    ).drop("kafka_key")


def _write_with_quarantine(lake: Lake, parsed_df: DataFrame, batch_id: int) -> None:
    valid_df, invalid_df = silver.split_by_schema_validity(parsed_df)
    lake.silver_quarantine.append(invalid_df.hint("rebalance"), batch_id)
    lake.silver.append(valid_df, batch_id)
