"""Parquet storage for a tokenised corpus, using list columns and a layout optimised for selective reads.

``tokens/`` has one file per shard, sorted by ascending ``doc_id`` within and across files. Row group and page sizes are
bounded and pages are indexed, so filters on ids or positions decode only the matching pages, and queries that do not
select ``ids`` read no tokens. ``shards/`` has one row per shard with its offset in the token stream.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnwire.llm.batches import list_array, lengths_to_offsets, cache_per_worker
from turnwire.llm.documents import doc_id, sanitize_text
from turnwire.llm.tokens import Encoder, Vocabulary, row_checksums

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, shard_start bigint, shard_end bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint, start bigint"


@dataclass(frozen=True)
class TokenEncodingLayout:
    """Parquet write options for token ids. With dictionary encoding, bit width depends on the row group's cardinality."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"The encoding must be 'dictionary' or 'delta', not {self.encoding!r}."
            )
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large and vary in size, so check the page size far more often than the default.
            "parquet.page.size.row.check.min": 4,
            "parquet.page.size.row.check.max": 64,
        }


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``, on any file system that Spark can write to."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        vocabulary: Vocabulary,
        layout: TokenEncodingLayout = TokenEncodingLayout(),
        shards: int | None = None,
    ) -> None:
        """Tokenise and write all documents. Never overwrites a store, and a store is readable only once complete.

        Null or empty text is encoded as just the end id. Rows with duplicate ids are all kept, ordered by text hash,
        and null ids sort last. Spark chooses the number of shards unless ``shards`` is set.
        """
        get_encoder = cache_per_worker(self.spark, lambda: Encoder(vocabulary))

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard = TaskContext.get().partitionId()
            tokens_written = 0
            for doc_ids, ids, offsets in get_encoder().encode_batches(batches):
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "shard": np.full(len(doc_ids), shard, np.int32),
                        "shard_start": tokens_written + offsets[:-1],
                        "shard_end": tokens_written + offsets[1:],
                        "ids": list_array(offsets, ids),
                    }
                )
                tokens_written += len(ids)

        # Sort before encoding: text is smaller than its token ids, and range sampling would run the encoder twice.
        texts = documents.select(
            doc_id(), sanitize_text().alias("text"), F.xxhash64("text").alias("tie")
        )
        sort_keys = [F.asc_nulls_last("doc_id"), "tie"]
        partitioned = (
            texts.repartitionByRange(shards, *sort_keys)
            if shards
            else texts.repartitionByRange(*sort_keys)
        )
        encoded = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            encode_partition, _TOKENS_SCHEMA
        )
        encoded.write.options(**layout.options()).parquet(f"{self.path}/tokens")

        preceding_shards = Window.orderBy("shard").rowsBetween(
            Window.unboundedPreceding, -1
        )
        shard_stats = (
            self._tokens()
            .groupBy("shard")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                F.count("*").alias("n_documents"),
                F.max("shard_end").alias("n_tokens"),
            )
        )
        shard_stats = shard_stats.withColumn(
            "start", F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0))
        )
        shard_stats.write.parquet(f"{self.path}/shards")

    def shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.path}/shards")

    def read(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the global token stream, ``n_tokens`` and ``ids``."""
        return self._placed(self._tokens())

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` with the same schema as `read`, trimming the boundary documents."""
        overlapping_shards = self.shards().filter(
            f"start < {stop} AND start + n_tokens > {start} AND {start} < {stop}"
        )
        first, last = overlapping_shards.selectExpr(
            "min((shard, start))", "max((shard, start))"
        ).first()
        if first is None:
            return self.read().limit(0)
        in_range = self._tokens().filter(
            f"(shard > {first.shard} OR shard = {first.shard} AND shard_end > {start - first.start}) AND "
            f"(shard < {last.shard} OR shard = {last.shard} AND shard_start < {stop - last.start})"
        )
        offset = F.greatest(start - F.col("start"), F.lit(0))
        length = F.least("n_tokens", stop - F.col("start")) - offset
        ids = F.slice("ids", offset.cast("int") + 1, length.cast("int"))
        return self._placed(in_range).withColumns(
            {"start": F.col("start") + offset, "n_tokens": length, "ids": ids}
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.path}/tokens")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        # Small enough to broadcast: two numbers per write task.
        shard_offsets = F.broadcast(self.shards().select("shard", "start"))
        return tokens.join(shard_offsets, "shard").selectExpr(
            "doc_id",
            "start + shard_start AS start",
            "shard_end - shard_start AS n_tokens",
            "ids",
        )


def ids_crc32(ids: Column) -> Column:
    """Compute the CRC-32 of a non-null array of token ids, serialised as little-endian unsigned 32-bit integers."""

    def checksum(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            row_checksums(
                id_lists.flatten().to_numpy(),
                lengths_to_offsets(id_lists.value_lengths().to_numpy()),
            )
        )

    return F.arrow_udf(checksum, "bigint")(ids)
