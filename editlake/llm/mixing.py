"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its source's
cumulative word count up to and including that document, divided by the source's share of the mix. Sorting by finish
time interleaves the sources so that every segment of the mix has the target proportions. The sequence is truncated
when it reaches the budget.

Only built-in DataFrame functions are used. Both running sums are range-partitioned on their sort keys, so that
neither a large source nor the whole mix passes through a single task, and they operate on sizes rather than texts.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlake.llm.columns import (
    all_columns,
    doc_id_sort_key,
    row_key,
    unique_column_name,
)
from editlake.operators.ordered import RunningAggregate, with_running_aggregates
from editlake.operators.skew import compute_balanced_chunks, get_shuffle_partitions
from editlake.sources.scratch import materialize, materialize_with_metrics

# Maps a source's name and zero-based rank (in code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]


def weights_by_name(weights: Mapping[str | None, float]) -> WeightFunction:
    """Look up each source's weight by name. Unlisted sources are excluded from the mix."""
    return lambda source, _: F.coalesce(
        *(F.when(source.eqNullSafe(name), weight) for name, weight in weights.items()),
        F.lit(0),
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources in name order."""
    return lambda _, rank: F.get(
        F.lit(list(weights)), (rank % len(weights)).cast("int")
    )


@dataclass(frozen=True)
class Mixture:
    """A planned mix of ``docs``, returned by :func:`plan_mixture`."""

    docs: DataFrame
    budget: float
    # One row per document: ``row`` (unique ID), ``key``, ``lot`` (sampling hash), ``doc_id``, ``source`` and ``size``.
    sizes: DataFrame
    # One row per source: ``source``, ``source_size``, ``weight`` and ``target``.
    targets: DataFrame
    # One row per document occurrence: ``row``, ``key``, ``size``, ``epoch``, ``finish_time`` and ``word_offset``.
    schedule: DataFrame

    def allocation(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken``, ``source``, ``uses``."""
        use_counts = self.schedule.groupBy("row").agg(F.count("*").alias("uses"))
        doc_stats = _with_targets(
            self.sizes.join(use_counts, "row", "left").fillna(0, "uses"), self.targets
        )
        sampled_words = (F.col("uses") * F.col("size")).alias("taken")
        return doc_stats.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "uses"
        )

    def documents(self) -> DataFrame:
        """Return the mix in order: one row per document occurrence, with its ``epoch`` and ``word_offset``."""
        key_col = unique_column_name(self.docs, "key")
        position_col = unique_column_name(self.docs, "use")
        positions = self.schedule.select(
            F.col("key").alias(key_col),
            F.struct("epoch", "word_offset").alias(position_col),
        )
        scheduled_docs = (
            self.docs.withColumn(key_col, _whole_row_key(self.docs))
            .dropDuplicates([key_col])
            .join(positions, key_col)
        )
        with_offsets = scheduled_docs.withColumns(
            {field: F.col(position_col)[field] for field in ("epoch", "word_offset")}
        )
        # Offsets are evenly distributed, so equal-width range partitions avoid a sampling pass over the texts.
        num_partitions = get_shuffle_partitions(self.docs)
        partition_id = (
            F.col("word_offset") * (num_partitions / max(self.budget, 1))
        ).cast("int")
        return (
            with_offsets.drop(key_col, position_col)
            .repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("word_offset")
        )


def plan_mixture(
    docs: DataFrame,
    weights: WeightFunction,
    *,
    source: str = "source",
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of ``budget_share`` times the word count of ``docs``, splitting words on ASCII whitespace.

    The budget is allocated to sources by weight. Each source is capped at ``max_epochs`` times its size, and any excess
    is redistributed to the others by weight. Documents are never split, so a source misses its target by less than one
    of its documents, and the mix exceeds the budget by less than one. The same rows and seed give the same mix.

    A null source is treated like any other. Documents without words and sources without a positive weight are
    excluded. Duplicate rows count as separate documents. Ties in finish time are broken by the random shuffle key.
    """
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "long"
    )
    id_columns = (
        F.monotonically_increasing_id(),
        _whole_row_key(docs),
        F.xxhash64(row_key()),
    )
    sizes = docs.select(*id_columns, "doc_id", source, word_count).toDF(
        "row", "key", "lot", "doc_id", "source", "size"
    )
    sizes, metrics = materialize_with_metrics(sizes, "sizes", words=F.sum("size"))
    budget = budget_share * (metrics["words"] or 0)
    targets = _allocate_budget(sizes, weights, budget, max_epochs)

    eligible = _with_targets(sizes, targets).filter(
        (F.col("size") > 0) & (F.col("target") > 0)
    )
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1
    )
    doc_epochs = eligible.withColumn("epoch", F.explode(epochs))
    doc_epochs = doc_epochs.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "lot"))
    queues = _running_sums(
        materialize(doc_epochs, "queues"),
        ["source"],
        ["epoch", "draw", "row"],
        given=F.col("size"),
    )

    # Truncate each queue after the document that reaches its target, so that no source is oversampled.
    truncated = queues.filter(F.col("given") - F.col("size") < F.col("target"))
    finish_time = (F.col("given") / (F.col("target") / budget)).alias("finish_time")
    finish_times = materialize(
        truncated.select("row", "key", "size", "epoch", "draw", finish_time),
        "finish-times",
    )
    interleaved = _running_sums(
        finish_times, [], ["finish_time", "draw", "row"], mixed=F.col("size")
    )
    schedule = interleaved.withColumn(
        "word_offset", F.col("mixed") - F.col("size")
    ).filter(F.col("word_offset") < budget)
    return Mixture(docs, budget, sizes, targets, schedule.drop("draw", "mixed"))


def _allocate_budget(
    sizes: DataFrame, weights: WeightFunction, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget across sources using closed-form water-filling.

    Sources saturate in order of capacity per unit of weight. Each source gives a candidate water level: the remaining
    budget divided by the remaining weight, assuming all earlier sources are saturated. The true level is the maximum.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.isnull("source").alias("unnamed")
    )
    ranked = _running_sums(
        materialize(sources, "sources"), [], ["unnamed", "source"], rank=F.lit(1)
    )
    weight = F.col("weight")
    capacity = max_epochs * F.col("source_size")
    weighted = ranked.withColumn(
        "weight", F.greatest(weights(F.col("source"), F.col("rank") - 1), F.lit(0.0))
    )
    weighted = materialize(
        weighted.withColumn("full_at", F.try_divide(capacity, weight)), "weights"
    )

    active_sources = weighted.filter(weight > 0)
    order = ["full_at", "rank"]
    window_args = {
        "keys": [],
        "order": order,
        "chunk": compute_balanced_chunks(active_sources, [], order),
    }
    active_sources = with_running_aggregates(
        active_sources,
        **window_args,
        filled=RunningAggregate(F.sum, capacity, include_current=False),
    )
    active_sources = with_running_aggregates(
        active_sources,
        **window_args,
        descending=True,
        open_weight=RunningAggregate(F.sum, weight),
    )
    level = (
        active_sources.agg(
            F.max((budget - F.zeroifnull("filled")) / F.col("open_weight"))
        ).first()[0]
        or 0.0
    )
    return weighted.select(
        "source",
        "source_size",
        "weight",
        F.least(capacity, level * weight).alias("target"),
    )


def _running_sums(
    df: DataFrame, keys: list[str], order: list[str], **values: Column
) -> DataFrame:
    aggregates = {
        name: RunningAggregate(F.sum, value) for name, value in values.items()
    }
    return with_running_aggregates(
        df,
        keys=keys,
        order=order,
        chunk=compute_balanced_chunks(df, keys, order),
        **aggregates,
    )


def _with_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Join ``df`` to ``targets`` on ``source``, using null-safe equality.

    ``targets`` is materialized, so Spark broadcasts it if it is small and otherwise splits skewed source partitions.
    """
    renamed_targets = targets.withColumnRenamed("source", "of_source")
    return df.join(
        renamed_targets, F.col("source").eqNullSafe(F.col("of_source"))
    ).drop("of_source")


def _whole_row_key(docs: DataFrame) -> Column:
    """Build a key shared only by rows that match in every column and are therefore interchangeable."""
    metadata_json = F.to_json(F.struct(*all_columns(docs.drop("text"))))
    return F.concat_ws(" ", doc_id_sort_key(), F.xxhash64("text", metadata_json))
