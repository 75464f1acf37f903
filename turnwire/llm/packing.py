"""Pack documents into training sequences using hierarchical best-fit bin packing.

Blocks of bounded size are packed independently with best-fit decreasing, and nearly full bins are finalised. Underfull
bins from several blocks become the items of the next round, forming a merge tree. The packing rounds process only item
IDs and lengths.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.execution import stage
from turnwire.llm.batches import explode_indices, list_array, cache_per_worker
from turnwire.llm.documents import doc_id, sanitize_text
from turnwire.llm.tokens import Encoder, Vocabulary, row_checksums

_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_PLACEMENT_SCHEMA = (
    "block bigint, item bigint, bin bigint, offset bigint, open_length bigint"
)


def chunk_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, with_ids: bool = True
) -> DataFrame:
    """Tokenise documents and split them into chunks of at most ``capacity`` tokens.

    A document's first chunk holds the remainder and the others are full. Returns one row per chunk with ``doc_id``,
    ``piece`` (the zero-based chunk index), ``start`` (the offset within the document), ``length``, ``ids_crc32`` and,
    if ``with_ids`` is set, ``ids``. A null or empty text yields only the end-of-document token. Duplicate rows are
    chunked independently.
    """
    get_encoder = cache_per_worker(documents.sparkSession, lambda: Encoder(vocabulary))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in get_encoder().encode_batches(batches):
            lengths = np.diff(offsets)
            doc_idx, chunk_idx = explode_indices(-(-lengths // capacity))
            chunk_starts = np.maximum(
                chunk_idx * capacity - (-lengths % capacity)[doc_idx], 0
            )
            chunk_offsets = np.append(offsets[doc_idx] + chunk_starts, len(token_ids))
            columns = {
                "doc_id": doc_ids.take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_starts,
                "length": np.diff(chunk_offsets),
                "ids_crc32": row_checksums(token_ids, chunk_offsets),
            }
            yield pa.record_batch(
                columns | {"ids": list_array(chunk_offsets, token_ids)}
                if with_ids
                else columns
            )

    texts_df = documents.select(doc_id(), sanitize_text().alias("text"))
    return texts_df.mapInArrow(
        chunk_batches,
        f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA,
    )


def pack_sequences(
    chunks_df: DataFrame,
    capacity: int,
    block_items: int = 32_768,
    fan_in: int = 16,
    fill_threshold: float = 0.995,
) -> DataFrame:
    """Bin-pack rows by ``length``, adding or replacing the ``sequence_id`` and ``offset`` columns.

    Sequences have no gaps and hold at most ``capacity`` tokens. Rows are hash-partitioned into blocks of about
    ``block_items``, so that each block has a similar length distribution. Bins with a fill ratio below
    ``fill_threshold`` are merged in the next round, ``fan_in`` blocks at a time. If they would exceed that round's block
    size, only the emptiest are carried forward and the rest are finalised. This costs at most one extra sequence per
    block: every merge needs a bin that is at least half empty, and best-fit leaves at most one such bin.

    Raises ValueError if a length is null or not between 1 and ``capacity``.
    """
    if not 2 <= fan_in <= block_items:
        raise ValueError("fan_in must lie between 2 and block_items.")
    rows_df = chunks_df.drop("sequence_id", "offset")
    rows_df = stage(
        rows_df.select(
            F.monotonically_increasing_id().alias("item"), F.struct("*").alias("row")
        )
    )
    items_df = rows_df.selectExpr("item", "bigint(row.length) AS length")
    n_items, n_valid = items_df.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {capacity})"
    ).first()
    if n_valid < n_items:
        raise ValueError(
            f"{n_items - n_valid} lengths are not between 1 and {capacity}."
        )

    def pack_block(block: pa.Table) -> pa.Table:
        return _pack_block(
            block, capacity, fill_threshold * capacity, block_items // fan_in
        )

    n_blocks = max(-(-n_items // block_items), 1)
    items_df = items_df.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(n_blocks)))
    round_dfs = []
    while n_blocks > 1:
        round_dfs.append(
            stage(items_df.groupBy("block").applyInArrow(pack_block, _PLACEMENT_SCHEMA))
        )
        items_df = round_dfs[-1].filter("open_length > 0")
        items_df = items_df.selectExpr(
            "bin AS item", "open_length AS length", f"block div {fan_in} AS block"
        )
        n_blocks = -(-n_blocks // fan_in)

    placements_df = items_df.groupBy("block").applyInArrow(
        pack_block, _PLACEMENT_SCHEMA
    )
    for round_df in reversed(round_dfs):
        merges_df = placements_df.selectExpr(
            "item AS bin", "bin AS merged_into", "offset AS shift"
        )
        placements_df = round_df.join(merges_df, "bin", "left").selectExpr(
            "item",
            "coalesce(merged_into, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    return rows_df.join(placements_df, "item").select(
        "row.*", F.col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated token ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list((offset, doc_id, ids))) AS pieces")
    )
    return sequences_df.selectExpr(
        "sequence_id",
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _pack_block(
    block: pa.Table, capacity: int, min_full_length: float, max_open_bins: int
) -> pa.Table:
    """Pack one block using best-fit decreasing.

    A bin's ID is the ID of its first item. If the bin stays open, that item's row holds its length in ``open_length``.
    """
    block = block.sort_by([("length", "descending"), ("item", "ascending")])
    item_ids = block["item"].to_numpy()
    lengths = block["length"].to_numpy()
    first_rows = np.empty_like(item_ids)
    offsets = np.empty_like(item_ids)
    bins_by_free_space = []
    for row, length in enumerate(lengths.tolist()):
        best_fit_idx = bisect_left(bins_by_free_space, (length, 0))
        free_space, first_row = (
            bins_by_free_space.pop(best_fit_idx)
            if best_fit_idx < len(bins_by_free_space)
            else (capacity, row)
        )
        first_rows[row], offsets[row] = first_row, capacity - free_space
        if free_space > length:
            insort(bins_by_free_space, (free_space - length, first_row))
    open_lengths = np.zeros_like(item_ids)
    for free_space, first_row in bins_by_free_space[-max_open_bins:]:
        if capacity - free_space < min_full_length:
            open_lengths[first_row] = capacity - free_space
    return pa.table(
        {
            "block": block["block"],
            "item": item_ids,
            "bin": item_ids[first_rows],
            "offset": offsets,
            "open_length": open_lengths,
        }
    )
