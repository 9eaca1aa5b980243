"""Batch jobs that rewrite stored tables. All jobs are idempotent and leave their input unchanged."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from editlake.analytics.activity import daily_metrics
from editlake.analytics.editors import daily_editor_sketches
from editlake.operators import repair
from editlake.operators.combine import run_concurrently, union_all
from editlake.operators.copies import deduplicate_records
from editlake.operators.gold import GOLD_TABLE_SPECS, GoldTableSpec, Partials
from editlake.schemas import KAFKA_POSITION_COLUMNS, SILVER
from editlake.sources.lake import open_gold_table
from editlake.sources.scratch import materialize
from editlake.sources.storage import join_path
from editlake.sources.tables import (
    KeyedTable,
    filter_by_dates,
    overwrite_date_partitions,
    with_day,
    write_if_absent,
)


def compact(tables: Sequence[KeyedTable]) -> None:
    """Compact each table's per-batch rows into one row per key, preserving all totals."""
    run_concurrently(tables[0].spark, KeyedTable.compact, tables)


def repair_gold(partials: Partials, output_dir: str) -> DataFrame:
    """Write the Gold tables under ``output_dir`` without replayed rows and return an overcount report.

    Tables completed by a previous attempt are not rewritten.
    """

    def repair_table(spec: GoldTableSpec) -> DataFrame:
        original_df = partials[spec]
        repaired_df = write_if_absent(
            repair.deduplicate_gold(spec, original_df), join_path(output_dir, spec.name)
        )
        return repair.measure_overcount(spec, original_df, repaired_df)

    spark = next(iter(partials.values())).sparkSession
    return union_all(run_concurrently(spark, repair_table, partials))


def rebuild_gold(stored_silver: DataFrame, output_dir: str) -> Partials:
    """Recompute the four Gold tables from Silver, write them under ``output_dir``, and return them.

    Unlike :func:`repair_gold`, this also recovers batches that were never written to a table. Tables completed
    by a previous attempt are not rewritten.
    """
    spark = stored_silver.sparkSession
    required_cols = [name for spec in GOLD_TABLE_SPECS for name in spec.silver_columns]
    edits_df = materialize(
        deduplicate_records(stored_silver, "kafka_timestamp", *required_cols).drop(
            *KAFKA_POSITION_COLUMNS
        ),
        "edits",
    )

    def rebuild_table(spec: GoldTableSpec) -> DataFrame:
        path = join_path(output_dir, spec.name)
        write_if_absent(spec.compute(edits_df), path)
        return open_gold_table(spark, spec, path).unmerged()

    return dict(
        zip(GOLD_TABLE_SPECS, run_concurrently(spark, rebuild_table, GOLD_TABLE_SPECS))
    )


def purge_bots(
    stored_bronze: DataFrame, stored_silver: DataFrame, output_dir: str
) -> Partials:
    """Write Silver without bot account edits under ``output_dir`` and rebuild the Gold tables from it.

    Gold is recomputed instead of decremented: a sum does not show whether any remaining edit had a non-null
    value, and recomputing avoids double subtraction. Tables completed by a previous attempt are not rewritten.
    """
    bot_accounts_df = materialize(
        repair.find_bot_accounts(stored_bronze), "bot-accounts"
    )
    human_edits_df = stored_silver.join(
        bot_accounts_df, "editor_name", "left_anti"
    ).select(*SILVER.names)
    return rebuild_gold(
        write_if_absent(human_edits_df, join_path(output_dir, "silver")), output_dir
    )


def repair_bronze(stored_bronze: DataFrame, output_path: str) -> DataFrame:
    """Write deduplicated Bronze to ``output_path``, partitioned by date, and return the written table."""
    return overwrite_date_partitions(
        with_day(repair.deduplicate_bronze(stored_bronze)),
        output_path,
        "kafka_timestamp",
    )


def backfill_silver(
    stored_bronze: DataFrame, stored_silver: DataFrame, output_path: str
) -> DataFrame:
    """Backfill Silver's missing edits from Bronze, write it to ``output_path`` partitioned by date, and return it."""
    merged_df = repair.backfill_silver(stored_bronze, stored_silver)
    return overwrite_date_partitions(
        with_day(merged_df), output_path, "kafka_timestamp"
    ).drop("dt")


def rebuild_daily_metrics(
    stored_silver: DataFrame, output_path: str, dates: Sequence[date] = ()
) -> DataFrame:
    """Rebuild the daily metrics at ``output_path`` for ``dates`` (all by default) and return the full table."""
    return overwrite_date_partitions(
        daily_metrics(filter_by_dates(stored_silver, dates)), output_path
    )


def store_editor_sketches(
    stored_silver: DataFrame, output_path: str, dates: Sequence[date] = ()
) -> DataFrame:
    """Rebuild the editor sketches at ``output_path`` for ``dates`` (all by default) and return the full table."""
    return overwrite_date_partitions(
        daily_editor_sketches(filter_by_dates(stored_silver, dates)), output_path
    )
