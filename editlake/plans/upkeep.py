"""Plans that audit, repair and compact stored tables."""

from pyspark.sql import DataFrame, SparkSession

from editlake import maintenance
from editlake.analytics import quality
from editlake.operators import gold, repair, serving
from editlake.schemas import MERGED_ROW_COUNT
from editlake.sources import datasets
from editlake.sources.lake import open_gold_table
from editlake.sources.scratch import create_output_dir
from editlake.sources.storage import join_path


def gold_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the four Gold tables and return the rows visible to readers afterwards."""
    output_dir = create_output_dir(spark, "compacted-gold")
    tables = {
        spec: open_gold_table(
            spark,
            spec,
            datasets.partials_path(data_dir, spec),
            snapshot_path=join_path(output_dir, spec.name),
        )
        for spec in gold.GOLD_TABLE_SPECS
    }
    maintenance.compact(list(tables.values()))
    return serving.union_gold_tables(
        {spec: table.unmerged() for spec, table in tables.items()}, [MERGED_ROW_COUNT]
    )


def gold_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each micro-batch for consistency across the four Gold tables."""
    return repair.audit_batches(datasets.read_all_partials(spark, data_dir))


def gold_replay_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the Gold tables without duplicates from replayed batches and return their sizes before and after."""
    return maintenance.repair_gold(
        datasets.read_all_partials(spark, data_dir),
        create_output_dir(spark, "repaired-gold"),
    )


def gold_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four Gold tables from the stored Silver table and return their rows."""
    rebuilt_tables = maintenance.rebuild_gold(
        datasets.silver_history(spark, data_dir),
        create_output_dir(spark, "rebuilt-gold"),
    )
    return serving.union_gold_tables(rebuilt_tables)


def leaked_bot_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge edits by known bot accounts from Silver and Gold and return the effect on each Gold row."""
    bronze_df = datasets.bronze_history(spark, data_dir)
    silver_df = datasets.silver_history(spark, data_dir)
    gold_before_purge = maintenance.rebuild_gold(
        silver_df, create_output_dir(spark, "unpurged-gold")
    )
    return repair.gold_corrections(
        gold_before_purge,
        maintenance.purge_bots(
            bronze_df, silver_df, create_output_dir(spark, "purged")
        ),
    )


def bronze_replay_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Bronze, rewrite it partitioned by day and return the new table."""
    bronze_df = datasets.bronze_history(spark, data_dir)
    return maintenance.repair_bronze(
        bronze_df, create_output_dir(spark, "repaired-bronze")
    )


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Silver from Bronze and return the merged table."""
    return maintenance.backfill_silver(
        datasets.bronze_history(spark, data_dir),
        datasets.silver_history(spark, data_dir),
        create_output_dir(spark, "backfilled-silver"),
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze records against Silver for each hour."""
    return repair.reconcile_layers(
        datasets.bronze_history(spark, data_dir),
        datasets.silver_history(spark, data_dir),
    )


def silver_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data quality metrics for the stored Silver table."""
    return quality.daily_profile(datasets.silver_history(spark, data_dir))
