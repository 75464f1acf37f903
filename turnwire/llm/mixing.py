"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source queues its documents in pseudorandom order, once per epoch. A document's virtual finish time is its source's
cumulative size divided by the source's target. Sorting all queues by finish time interleaves the sources proportionally
throughout the mix, which is then truncated at the budget. Both running totals are computed over range partitions of
narrow rows, so a skewed source is spread across tasks and any number of sources is supported.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwire.execution import stage
from turnwire.llm.documents import row_key, sanitize_text, join_documents
from turnwire.operators.ordering import MAX_ROWS_PER_TASK, number_rows, running_total

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name, with None as the key for the null source. Unlisted sources get no weight."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources_df.sparkSession.createDataFrame(
            rows, "name string, weight double"
        )
        return sources_df.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        ).drop("name")

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = number_rows(sources_df, [], [F.asc_nulls_last("source")], "place")
        weight_idx = ((F.col("place") - 1) % len(weights)).cast("int")
        return numbered_df.withColumn(
            "weight", F.get(F.lit(list(weights)), weight_idx)
        ).drop("place")

    return add_weights


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def build_schedule(
    documents: DataFrame,
    weighting: Weighting,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Build the sampling schedule, with one row per document and ``epoch``.

    ``chosen`` marks the rows included in the mix, and ``position`` is the cumulative size of the preceding rows. The
    other columns are ``row`` (a unique input row ID), ``row_key``, ``source``, ``size``, ``source_size`` and ``target``.

    ``size`` defaults to the word count and ``budget`` to the sum of all sizes. The budget is allocated by weight, with
    each source capped at ``max_epochs`` times its size and the excess redistributed to the others. Documents are never
    split and the budget is never exceeded. A null source is treated like any other. Zero-size documents and sources
    without a positive weight are never selected. Duplicate rows are scheduled separately. The result depends on the
    input rows and the seed, not on row order or partitioning.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "A mix needs at least one epoch and a budget that is not negative."
        )
    size = F.greatest(
        (word_count(sanitize_text()) if size is None else size).cast("bigint"), F.lit(0)
    )
    # Wrap the source in a struct to get a null-safe join key.
    queue_key = F.struct(F.col("source").cast("string").alias("source")).alias("queue")
    sizes_df = stage(
        documents.select(
            row_key(documents),
            queue_key,
            size.alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    sources_df = weighting(
        sizes_df.groupBy("queue.source").agg(F.sum("size").alias("source_size"))
    )
    sources_df = stage(
        sources_df.withColumn("weight", F.expr("greatest(nanvl(double(weight), 0), 0)"))
    )
    if budget is None:
        budget = sources_df.agg(F.sum("source_size")).first()[0] or 0
    targets_df = _allocate_budget(sources_df, budget, max_epochs).select(
        queue_key, "source_size", "target"
    )

    hashed_df = sizes_df.withColumn("draw", F.xxhash64(F.lit(seed), "row_key"))
    queued_df = (
        running_total(hashed_df, ["queue"], ["draw", "row"], "size", "queued")
        .join(targets_df, "queue")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn(
            "finish",
            F.expr(
                "if(size > 0, try_divide(epoch * source_size + queued, target), NULL)"
            ),
        )
    )
    interleaved_df = running_total(
        queued_df,
        [],
        [F.asc_nulls_last("finish"), "draw", "row", "epoch"],
        "size",
        "served",
    )
    return interleaved_df.selectExpr(
        "row",
        "row_key",
        "queue.source",
        "size",
        "source_size",
        "target",
        "epoch",
        f"finish IS NOT NULL AND served <= {int(budget)} AS chosen",
        "served - size AS position",
    )


def sum_sampled_sizes(schedule_df: DataFrame) -> DataFrame:
    """Aggregate `build_schedule` output to one row per document, with its sampled size over all epochs as ``taken``."""
    grouped = schedule_df.groupBy(
        "row", "row_key.doc_id", "size", "source_size", "target", "source"
    )
    totals_df = grouped.agg(F.expr("sum(if(chosen, size, 0)) AS taken"))
    return totals_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def materialize_mix(
    documents: DataFrame, schedule_df: DataFrame, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return ``position``, ``epoch`` and ``document`` for each row selected by `build_schedule`.

    The texts are shuffled once. If identical rows are selected more than ``task_rows`` times in total, the join key is
    salted to mitigate skew, and a second shuffle sends one copy of the row to each salt value.
    """
    selected_df = schedule_df.filter("chosen").select("row_key", "position", "epoch")
    max_rows_per_key = (
        selected_df.groupBy("row_key").count().agg(F.max("count")).first()[0] or 0
    )
    if max_rows_per_key <= task_rows:
        return join_documents(selected_df, documents).drop("row_key")
    salted_df = selected_df.withColumn(
        "salt", F.pmod(F.xxhash64("position"), F.lit(-(-max_rows_per_key // task_rows)))
    )
    salted_documents_df = join_documents(
        salted_df.select("row_key", "salt").distinct(), documents
    )
    return salted_df.join(salted_documents_df, ["row_key", "salt"]).drop(
        "row_key", "salt"
    )


def _allocate_budget(sources_df: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources until no more reach their cap."""
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    budget_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * budget_per_weight > capacity
        n_capped, capped_size, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", F.least(weight * budget_per_weight, capacity.cast("double"))
            )
        budget_per_weight = (budget - (capped_size or 0)) / uncapped_weight
        prev_n_capped = n_capped
