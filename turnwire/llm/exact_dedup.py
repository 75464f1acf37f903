"""Sort-based exact deduplication: sorting by content makes equal texts adjacent, and they are compared in full.

Equality is never decided by a hash alone. The texts are shuffled once. The document id is part of the range
partitioning key, so a very large duplicate group is spread over many tasks; runs that cross partition boundaries are
merged afterwards.
"""

import hashlib
import string
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Literal

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwire.execution import stage
from turnwire.llm.batches import map_partition_rows
from turnwire.llm.documents import ROW_KEY_TYPE, row_key, sanitize_text, join_documents

# Splitters (range partition bounds) are sampled and sent to every task, so they hold only a prefix of this many bytes
# and a checksum of the content.
SPLITTER_BYTES = 64

KeepStrategy = Literal["smallest", "largest"]

_MEMBERS_SCHEMA = (
    f"run bigint, row_key {ROW_KEY_TYPE}, size bigint, text_sha256 string, edge binary"
)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_exact_duplicates(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = ascii_lower,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key``.

    Rows whose texts are identical after ``normalise`` form a group. Exactly one row per group is kept, even among
    fully identical rows: the one with the smallest or largest id. A row with a null id is kept only if no row in its
    group has an id. Null and empty texts form one group. The digest is computed on the normalised text in UTF-8.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}.")
    id_col = F.col("row_key.doc_id")
    keep_order = [
        id_col.isNull(),
        id_col if keep == "smallest" else F.bitwise_not(id_col),
        "row_key",
    ]
    sorted_df = (
        documents.select(
            normalise(sanitize_text()).cast("binary").alias("content"),
            row_key(documents),
        )
        .select(*_splitter(F.col("content")), "content", "row_key")
        .repartitionByRange("head", "checksum", *keep_order)
        .sortWithinPartitions("head", "checksum", "content", *keep_order)
    )
    # Materialise the result so that the sampled partition bounds, and therefore the run ids, stay stable.
    members = stage(
        map_partition_rows(sorted_df, _label_duplicate_runs, _MEMBERS_SCHEMA)
    )

    run_heads = members.filter("size IS NOT NULL")
    interior_runs = run_heads.filter("edge IS NULL").selectExpr(
        "run", "(run, row_key) AS keeper", "size", "text_sha256"
    )
    boundary_runs = (
        run_heads.filter("edge IS NOT NULL")
        .groupBy("text_sha256", "edge")
        .agg(
            F.collect_list("run").alias("runs"),
            F.min_by(F.struct("run", "row_key"), F.struct(*keep_order)).alias("keeper"),
            F.sum("size").alias("size"),
        )
        .select(F.explode("runs").alias("run"), "keeper", "size", "text_sha256")
    )
    groups = interior_runs.unionByName(boundary_runs)
    return (
        members.selectExpr("run", "row_key", "size IS NOT NULL AS leads")
        .join(groups, "run")
        .selectExpr(
            "row_key.doc_id",
            "keeper.row_key.doc_id AS keep_id",
            "size AS group_size",
            "leads AND run = keeper.run AS kept",
            "text_sha256",
            "row_key",
        )
    )


def drop_exact_duplicates(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = ascii_lower,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their original columns."""
    kept_keys = (
        find_exact_duplicates(documents, normalise, keep)
        .filter("kept")
        .select("row_key")
    )
    return join_documents(kept_keys, documents).select("document.*")


def _splitter(content: Column) -> list[Column]:
    return [
        F.substring(content, 1, SPLITTER_BYTES).alias("head"),
        F.xxhash64(content).alias("checksum"),
    ]


def _label_duplicate_runs(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Assign an id to each run of consecutive equal texts. The first row of a run carries its size and digest.

    Only runs with the partition's first or last splitter value can continue in another partition. These also carry
    their text so that they can be merged.
    """
    run_id = TaskContext.get().partitionId() << 40
    run_heads = []
    for group_index, (_, group_rows) in enumerate(groupby(rows, itemgetter(0, 1))):
        yield from (
            run_heads
            if group_index == 1
            else [(*run_head[:-1], None) for run_head in run_heads]
        )
        run_heads = []
        for content, duplicates in groupby(group_rows, itemgetter(2)):
            keys = map(itemgetter(3), duplicates)
            run_id = run_id + 1
            first_key = next(keys)
            size = 1
            for size, key in enumerate(keys, 2):
                yield run_id, key, None, None, None
            run_heads.append(
                (run_id, first_key, size, hashlib.sha256(content).hexdigest(), content)
            )
    yield from run_heads
