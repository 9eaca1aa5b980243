"""Parquet tables with exactly-once micro-batch appends.

There are no transactions across a job's tables, and Spark replays a batch after a crash. Each batch is
therefore written to its own ``batch_id=<n>`` partition. A replay skips a committed partition and overwrites an
uncommitted one, and readers only see committed partitions. The result is ordinary partitioned Parquet.
"""

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from editlake.functions.clock import HOUR, sent_date, time_bucket_index, utc_date
from editlake.operators.combine import union_all
from editlake.schemas import BATCH_ID, DATE, MERGED_ROW_COUNT, INT, LONG, columns
from editlake.sources import storage

# Some clusters disable the success marker, but these tables depend on it.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# A keyed table compacts its recent batches into a snapshot once this many have accumulated.
BATCHES_PER_SNAPSHOT = 12
# Target rows per snapshot partition. The hash range of the first key is halved up to ten times to reach it.
ROWS_PER_KEY_RANGE = 250_000
_KEY_RANGE, _KEY_BITS = "key_range", 10
# Sentinel ``after`` value for a full snapshot, which covers the table from its first batch.
_WHOLE = -1


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the columns of ``schema``."""
    null_exprs = (
        f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
        for column in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it is missing. Other errors propagate."""
    return (
        spark.read.schema(schema).parquet(path)
        if storage.exists(spark, path)
        else create_empty_df(spark, schema)
    )


def with_day(rows: DataFrame) -> DataFrame:
    """Add ``dt``, the UTC date on which each record was sent."""
    return rows.withColumn("dt", sent_date())


def filter_by_dates(
    df: DataFrame, days: Sequence[date], time_column: str = "kafka_timestamp"
) -> DataFrame:
    """Filter to the given UTC dates, pruning ``dt`` partitions if present. Return all rows if ``days`` is empty."""
    if not days:
        return df
    date_col = F.col("dt") if "dt" in df.columns else utc_date(time_column)
    return df.filter(
        date_col.isin(*(F.lit(day.isoformat()).cast(DATE) for day in days))
    )


def overwrite_date_partitions(rows: DataFrame, path: str, *order: str) -> DataFrame:
    """Overwrite only the ``dt`` partitions present in ``rows`` and return the full table.

    Rebalancing keeps each task from writing a small file per date, while still splitting large partitions. Each
    file is sorted by ``order`` to enable data skipping for filters on those columns.
    """
    writer = (
        rows.hint("rebalance", "dt")
        .sortWithinPartitions("dt", *order)
        .write.partitionBy("dt")
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return read_or_empty(rows.sparkSession, path, rows.schema).select(*rows.columns)


def write_if_absent(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` unless a committed table already exists there, and return the stored table.

    Data files without a success marker are never overwritten; they raise ``FileExistsError``.
    """
    spark = rows.sparkSession
    if not storage.has_success_marker(spark, path):
        if any(map(storage.is_data, storage.names(spark, path))):
            raise FileExistsError(
                f"{path} holds an unfinished table; choose another folder"
            )
        rows.write.mode("append").options(**_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with one partition per micro-batch.

    With ``by_day``, each batch is subpartitioned by ``dt`` so that readers can prune by date. Files from external
    writers at ``path``, in a flat, partitioned or nested layout, are part of the table, so a job can adopt an
    existing table. ``other_names`` maps columns to their aliases in those files. Non-Parquet files raise an error.
    """

    spark: SparkSession
    path: str
    schema: StructType
    by_day: bool = False
    other_names: Mapping[str, str] = field(default_factory=dict)

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Write ``rows`` as the given batch unless it is already committed. Return whether it was written."""
        if self.holds(batch_id):
            return False
        if not self._noted("first"):
            self._note("first", batch_id)
        rows = rows.select(*self.schema.names)
        self._store(
            with_day(rows).write.partitionBy("dt") if self.by_day else rows.write,
            batch_id,
        )
        return True

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return storage.has_success_marker(self.spark, self._folder(batch_id))

    def next_batch_id(self) -> int:
        """Return the highest existing batch ID plus one, counting uncommitted batches."""
        entries = self._entries()
        external_max_ids = (
            df.agg(F.max(BATCH_ID)).first()[0] or 0 for df in self._inherited(entries)
        )
        return max([-1, *storage.numbers(entries, BATCH_ID), *external_max_ids]) + 1

    def give_up_unfinished(self) -> None:
        """Mark uncommitted batches as aborted, excluding them permanently because they will not be replayed."""
        entries = self._entries()
        for batch_id in set(storage.numbers(entries, BATCH_ID)) - set(
            self._finished_batches(entries)
        ):
            self._note("given_up", batch_id)

    def current(self) -> DataFrame:
        """Return the table contents without the partition columns."""
        return self.read().select(*self.schema.names)

    def read(self) -> DataFrame:
        """Read all batches committed so far, including the ``batch_id`` column."""
        entries = self._entries()
        dfs = self._inherited(entries)
        if committed_ids := self._finished_batches(entries):
            # With a single glob instead of one path per batch, Spark lists the files on the executors.
            batches_df = _read_partitions(
                self.spark, self.path, [self._folder("[0-9-]*")], self._stored_schema()
            )
            uncommitted_ids = set(storage.numbers(entries, BATCH_ID)) - set(
                committed_ids
            )
            dfs.append(
                batches_df.filter(
                    (F.col(BATCH_ID) <= committed_ids[-1])
                    & ~F.col(BATCH_ID).isin(uncommitted_ids)
                )
            )
        return union_all(dfs or [self.read_batches([])])

    def read_after(self, batch_id: int) -> DataFrame:
        """Read the committed batches with IDs greater than ``batch_id``."""
        entries = self._entries()
        newer_df = self.read_batches(
            n for n in self._finished_batches(entries) if n > batch_id
        )
        return union_all(
            [
                newer_df,
                *(
                    df.filter(F.col(BATCH_ID) > batch_id)
                    for df in self._inherited(entries)
                ),
            ]
        )

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches without listing the rest of the table."""
        return _read_partitions(
            self.spark, self.path, map(self._folder, batch_ids), self._stored_schema()
        )

    def read_previous(self, batch_id: int) -> DataFrame:
        """Read the last committed batch before ``batch_id``."""
        if self.holds(batch_id - 1):
            return self.read_batches([batch_id - 1])
        return self.read_batches(
            [n for n in self._finished_batches(self._entries()) if n < batch_id][-1:]
        )

    def _store(self, writer: DataFrameWriter, batch_id: int) -> None:
        _overwrite_uncommitted(writer, self._folder(batch_id))

    def _entries(self) -> list[str]:
        return list(filter(storage.is_data, storage.names(self.spark, self.path)))

    def _finished_batches(self, entries: list[str]) -> list[int]:
        """Return the committed batch IDs in ascending order.

        A batch starts only after the previous one is committed or aborted, so only the latest needs checking.
        Partitions that predate the first appended batch come from an external writer and need no success marker.
        """
        batch_ids = storage.numbers(entries, BATCH_ID)
        if not batch_ids:
            return []
        if not storage.has_success_marker(self.spark, self._folder(batch_ids[-1])):
            batch_ids = (
                batch_ids[:-1]
                if any(first_id <= batch_ids[-1] for first_id in self._noted("first"))
                else batch_ids
            )
        return sorted(set(batch_ids) - set(self._noted("given_up")))

    def _inherited(self, entries: list[str]) -> list[DataFrame]:
        """Read externally written data stored outside the batch partitions."""
        external_entries = [
            name for name in entries if not re.fullmatch(rf"{BATCH_ID}=-?\d+", name)
        ]
        if not external_entries:
            return []
        alias_types = {
            alias: self.schema[name].dataType
            for name, alias in self.other_names.items()
        }
        coalesced_cols = {
            name: F.coalesce(name, alias) for name, alias in self.other_names.items()
        }
        dfs = _read_any_layout(
            self.spark,
            self.path,
            external_entries,
            columns(self.schema, batch_id=LONG, **alias_types),
        )
        dfs = [
            df.withColumns(coalesced_cols).select(*self.schema.names, BATCH_ID)
            for df in dfs
        ]
        return list(map(with_day, dfs)) if self.by_day else dfs

    def _note(self, name: str, batch_id: int) -> None:
        storage.create_dir(
            self.spark, storage.join_path(self.path, "_batches", f"{name}={batch_id}")
        )

    def _noted(self, name: str) -> list[int]:
        return storage.list_partition_values(
            self.spark, storage.join_path(self.path, "_batches"), name
        )

    def _folder(self, batch_id: int | str) -> str:
        return storage.join_path(self.path, f"{BATCH_ID}={batch_id}")

    def _stored_schema(self) -> StructType:
        batch_schema = columns(self.schema, batch_id=LONG)
        return columns(batch_schema, dt=DATE) if self.by_day else batch_schema


class StreamSourceTable(BatchTable):
    """A table read by a streaming file source, which picks up new files without waiting for a success marker.

    Each batch is therefore committed to a hidden staging directory first. A replay only completes the move, so
    files that a consumer may have read are never rewritten.
    """

    def _store(self, writer: DataFrameWriter, batch_id: int) -> None:
        staging_dir = storage.join_path(self._folder(batch_id), "_staged")
        if not storage.has_success_marker(self.spark, staging_dir):
            _overwrite_uncommitted(writer, staging_dir)
        storage.publish_files(self.spark, staging_dir, self._folder(batch_id))


def latest(name: str) -> Column:
    """Aggregate a column to its value from the latest batch, giving upsert semantics."""
    return F.max_by(name, BATCH_ID)


@dataclass(frozen=True)
class _Snapshot:
    """A compacted range of batches, from ``after`` (exclusive) to ``through`` (inclusive)."""

    after: int
    through: int

    @property
    def batches(self) -> int:
        return self.through - self.after


@dataclass(frozen=True, kw_only=True)
class KeyedTable(BatchTable):
    """A merge-on-read table that aggregates the rows of all batches into one row per key.

    A batch writes only the keys that it changes, so its cost does not grow with the table. ``fold`` provides the
    aggregate for each non-key column: :func:`latest` for upserts, or a sum for partial totals.

    Batches are periodically compacted into a snapshot, which readers use instead. Each new snapshot also merges
    preceding snapshots that cover no more batches than it does. After ``n`` batches, a reader therefore opens about
    ``log n`` snapshots, and each row has been rewritten about ``log n`` times.
    """

    keys: Sequence[str]
    fold: Callable[[str], Column] = latest
    snapshot_path: str | None = None

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        written = super().append(rows, batch_id)
        last_compacted_id = self.compacted_through()
        if (
            batch_id - (_WHOLE if last_compacted_id is None else last_compacted_id)
            >= BATCHES_PER_SNAPSHOT
        ):
            snapshots = self._snapshots_in_use()
            num_retained = len(snapshots)
            while (
                num_retained
                and snapshots[num_retained - 1].batches
                <= batch_id - snapshots[num_retained - 1].through
            ):
                num_retained -= 1
            after_id = snapshots[num_retained - 1].through if num_retained else _WHOLE
            self._write_snapshot(
                _Snapshot(after_id, batch_id),
                self._unfolded(snapshots),
                snapshots[num_retained:],
            )
        return written

    def current(self) -> DataFrame:
        """Return one merged row per key."""
        return self.merge(self.unmerged()).select(*self.schema.names)

    def unmerged(self, near: DataFrame | None = None) -> DataFrame:
        """Read the active snapshots and all later batches. ``folded_rows`` counts the source rows behind each row.

        With ``near``, prune the partitions of large snapshots that contain none of its values for the first key.
        """
        snapshots = self._snapshots_in_use()
        uncompacted_df = self._unfolded(snapshots)
        return (
            uncompacted_df.unionByName(self._read_snapshots(snapshots, near))
            if snapshots
            else uncompacted_df
        )

    def least_folded(self) -> DataFrame:
        """Return the raw batch rows, falling back to :meth:`unmerged` if any have expired since compaction."""
        raw_df, unmerged_df = self.read(), self.unmerged()
        return (
            raw_df
            if raw_df.count()
            >= (unmerged_df.agg(F.sum(MERGED_ROW_COUNT)).first()[0] or 0)
            else unmerged_df
        )

    def merge(self, unmerged_df: DataFrame) -> DataFrame:
        """Aggregate rows from :meth:`unmerged` into one row per key."""
        agg_exprs = [
            self.fold(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        return unmerged_df.groupBy(*self.keys).agg(
            *agg_exprs,
            F.max(BATCH_ID).alias(BATCH_ID),
            F.sum(MERGED_ROW_COUNT).alias(MERGED_ROW_COUNT),
        )

    def compact(self) -> None:
        """Compact all stored data into a single snapshot.

        Existing data is not modified or deleted, and the snapshot becomes visible only once committed. It is
        therefore safe to compact during concurrent reads and writes, and to retry an interrupted compaction.
        """
        snapshots = self._snapshots_in_use()
        uncompacted_df = self._unfolded(snapshots)
        max_batch_id = uncompacted_df.agg(F.max(BATCH_ID)).first()[0]
        if max_batch_id is not None or snapshots:
            end_id = (
                snapshots[-1].through if max_batch_id is None else max(max_batch_id, 0)
            )
            self._write_snapshot(_Snapshot(_WHOLE, end_id), uncompacted_df, snapshots)

    def compacted_through(self) -> int | None:
        """Return the last batch ID covered by the latest committed snapshot, or ``None`` if there is none."""
        end_ids = storage.list_partition_values(
            self.spark, self._snapshots(), "through"
        )
        return next((n for n in reversed(end_ids) if self._longest_snapshot(n)), None)

    def holds(self, batch_id: int) -> bool:
        last_compacted_id = self.compacted_through()
        return (
            last_compacted_id is not None and batch_id <= last_compacted_id
        ) or super().holds(batch_id)

    def next_batch_id(self) -> int:
        last_compacted_id = self.compacted_through()
        return max(
            super().next_batch_id(),
            0 if last_compacted_id is None else last_compacted_id + 1,
        )

    def _unfolded(self, snapshots: list[_Snapshot]) -> DataFrame:
        df = self.read_after(snapshots[-1].through) if snapshots else self.read()
        return df.withColumn(MERGED_ROW_COUNT, F.lit(1).cast(LONG))

    def _write_snapshot(
        self,
        new: _Snapshot,
        uncompacted_df: DataFrame,
        prior_snapshots: list[_Snapshot],
    ) -> None:
        path = self._snapshot(new)
        if storage.has_success_marker(self.spark, path):
            return
        df = uncompacted_df.filter(F.zeroifnull(BATCH_ID) <= new.through).unionByName(
            self._read_snapshots(prior_snapshots)
        )
        range_bits = min((df.count() // ROWS_PER_KEY_RANGE).bit_length(), _KEY_BITS)
        merged_df = self.merge(df).withColumn(
            _KEY_RANGE, F.shiftright(self._finest_range(), _KEY_BITS - range_bits)
        )
        _overwrite_uncommitted(
            (
                merged_df.hint("rebalance", _KEY_RANGE) if range_bits else merged_df
            ).write.partitionBy(_KEY_RANGE),
            path,
        )

    def _read_snapshots(
        self, snapshots: list[_Snapshot], near: DataFrame | None = None
    ) -> DataFrame:
        schema = columns(self.schema, batch_id=LONG, folded_rows=LONG)
        paths = map(self._snapshot, snapshots)
        df = _read_partitions(
            self.spark, self._snapshots(), paths, columns(schema, key_range=INT)
        )
        if near is not None:
            leaf_ranges = near.agg(F.collect_set(self._finest_range())).first()[0]
            matching_ranges = {
                0,
                *(
                    range_id >> shift
                    for range_id in leaf_ranges
                    for shift in range(_KEY_BITS + 1)
                ),
            }
            df = df.filter(f"{_KEY_RANGE} IN ({', '.join(map(str, matching_ranges))})")
        return df.select(*schema.names)

    def _finest_range(self) -> Column:
        """Return the leaf hash range of the first key.

        Ranges form a binary tree: range 1 covers all keys, and range ``n`` splits into ``2n`` and ``2n + 1``.
        """
        return 2**_KEY_BITS + F.pmod(F.hash(self.keys[0]), F.lit(2**_KEY_BITS))

    def _snapshots_in_use(self) -> list[_Snapshot]:
        """Return the shortest snapshot chain that covers as much of the table as possible, oldest first.

        A snapshot written during a compaction may depend on others that have since expired, and is then skipped.
        """
        missing_end_id = None
        for end_id in reversed(
            storage.list_partition_values(self.spark, self._snapshots(), "through")
        ):
            chain = []
            while end_id != _WHOLE and (snapshot := self._longest_snapshot(end_id)):
                chain.insert(0, snapshot)
                end_id = snapshot.after
            if end_id == _WHOLE and (
                missing_end_id is None or chain[0].through >= missing_end_id
            ):
                return chain
            if chain and missing_end_id is None:
                missing_end_id = end_id
        if missing_end_id is not None:
            raise FileNotFoundError(
                f"{self._snapshots()} lacks the snapshot through batch {missing_end_id}"
            )
        return []

    def _longest_snapshot(self, end_id: int) -> _Snapshot | None:
        after_ids = storage.list_partition_values(
            self.spark,
            storage.join_path(self._snapshots(), f"through={end_id}"),
            "after",
        )
        snapshots = (_Snapshot(after_id, end_id) for after_id in after_ids)
        return next(
            (
                s
                for s in snapshots
                if storage.has_success_marker(self.spark, self._snapshot(s))
            ),
            None,
        )

    def _snapshots(self) -> str:
        return self.snapshot_path or storage.join_path(self.path, "_snapshots")

    def _snapshot(self, snapshot: _Snapshot) -> str:
        return storage.join_path(
            self._snapshots(), f"through={snapshot.through}", f"after={snapshot.after}"
        )


@dataclass(frozen=True)
class HourlyLog:
    """A log partitioned by ``hour`` (hours since the epoch), for jobs that look up historical rows.

    A batch reads only the hours that it affects, regardless of the log's size. A replay overwrites its own rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    time_column: str

    def append(self, rows: DataFrame, batch_id: int) -> set[int]:
        """Write ``rows`` and return their hours. Small partitions get one file; large ones are split across tasks."""
        observation = Observation()
        (
            rows.select(
                *self.schema.names,
                time_bucket_index(self.time_column, HOUR).alias("hour"),
            )
            .hint("rebalance", "hour")
            .observe(observation, F.to_json(F.collect_set("hour")).alias("hours"))
            .withColumn(BATCH_ID, F.lit(batch_id))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite", partitionBy=["hour", BATCH_ID])
        )
        return set(json.loads(observation.get["hours"]))

    def read_hours(self, hours: Iterable[int]) -> DataFrame:
        """Read the given hourly partitions, including the ``batch_id`` column."""
        existing_hours = set(hours).intersection(
            storage.list_partition_values(self.spark, self.path, "hour")
        )
        paths = (
            storage.join_path(self.path, f"hour={hour}")
            for hour in sorted(existing_hours)
        )
        stored_schema = columns(self.schema, hour=LONG, batch_id=LONG)
        return _read_partitions(self.spark, self.path, paths, stored_schema).drop(
            "hour"
        )


def _overwrite_uncommitted(writer: DataFrameWriter, path: str) -> None:
    """Write to a directory that has no success marker yet, overwriting any partial output from a failed attempt."""
    writer.mode("overwrite").options(**_SUCCESS_MARKER_OPTIONS).parquet(path)


def _read_partitions(
    spark: SparkSession, root: str, folders: Iterable[str], schema: StructType
) -> DataFrame:
    paths = list(folders)
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths)


def _read_any_layout(
    spark: SparkSession, root: str, entries: list[str], schema: StructType
) -> list[DataFrame]:
    """Read flat, partitioned or nested Parquet from ``entries`` under ``root``, or ``root`` itself if it is a file."""
    if storage.is_file(spark, root):
        return [spark.read.schema(schema).parquet(root)]
    partition_globs = {
        f"{name.partition('=')[0]}=*"
        for name in entries
        if "=" in name and not name.startswith(BATCH_ID)
    }
    partition_globs.update(name for name in entries if name.startswith(f"{BATCH_ID}="))
    dfs = [
        _read_partitions(spark, root, [storage.join_path(root, pattern)], schema)
        for pattern in sorted(partition_globs)
    ]

    if unpartitioned_globs := {
        "*.parquet" if name.endswith(".parquet") else name
        for name in entries
        if "=" not in name
    }:
        paths = [
            storage.join_path(root, pattern) for pattern in sorted(unpartitioned_globs)
        ]
        dfs.append(
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        nested_partition_regex = re.compile(
            f"/({'|'.join(set(schema.names) - {BATCH_ID})})="
        )
        if unpartitioned_globs != {"*.parquet"} and any(
            map(nested_partition_regex.search, dfs[-1].inputFiles())
        ):
            raise ValueError(
                f"{root} has partition folders below other folders, where their values cannot be read"
            )
    return dfs
