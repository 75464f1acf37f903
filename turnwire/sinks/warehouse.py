"""Output tables stored as numbered batches of Parquet files.

Each write adds a ``<table>/batch=N`` directory, which is committed once the table's next manifest lists it. Committed
batches are never overwritten or deleted, so a failed write leaves the table unchanged. Small batches are compacted as
they accumulate, so a table has only a few dozen active batches regardless of age. Each table supports only one writer
at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnwire.execution import resolve_hadoop_path, semi_join, get_shared_dir, stage

# Compaction threshold: this many batches with the same write count are merged into one.
MERGED_BATCHES = 16
# Flags a key-only row that marks all rows for that key as deleted.
_TOMBSTONE = "_retired"

# Maps each active batch ID, oldest first, to the number of writes it represents.
Manifest = dict[int, int]


@dataclass(frozen=True)
class Table:
    """An output table definition.

    Rewriting a key replaces all of its rows: readers see only the latest batch containing that key. Writers must never
    repeat a key in a ``write_once`` table, which lets readers skip this deduplication.
    """

    name: str
    schema: str
    key: Sequence[str]
    partition: str | None = None
    write_once: bool = False

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def shape(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema. Raises an error if a column is missing."""
        return df.selectExpr(*self.fields.names).to(self.fields)


class Warehouse:
    """Reads and writes output tables under a root directory on any Spark-supported file system."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._last_seen: dict[str, tuple[int, Manifest]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty scratch warehouse in the cluster's shared directory."""
        return cls(
            spark, f"{get_shared_dir(spark).rstrip('/')}/turnwire-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has_path(self, name: str) -> bool:
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self.path(name))
        return file_system.exists(hadoop_path)

    def batches(self, table: Table) -> list[int]:
        """Return the active batch IDs. Directories of all other batches are safe to delete."""
        return list(self._manifest(table)[1])

    def exists(self, table: Table) -> bool:
        """Return whether any row has ever been written to the table."""
        return bool(self.batches(table))

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it has never been written."""
        return self._current(table, self.batches(table))

    def pick(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``. Only key columns are read from non-matching batches."""
        batch_ids = self.batches(table)
        if len(batch_ids) > 1:
            matched_df = self._scan(table, batch_ids).join(
                keys_df, list(table.key), "left_semi"
            )
            batch_ids = sorted(
                row.batch for row in matched_df.select("batch").distinct().collect()
            )
        return semi_join(self._current(table, batch_ids), keys_df, table.key)

    def write(self, table: Table, df: DataFrame) -> int | None:
        """Commit ``df`` as a new batch and return its ID. If ``df`` is empty, commit nothing and return None."""
        version, manifest = self._manifest(table)
        batch_id = self._store(table, df, manifest)
        if batch_id is None:
            return None
        manifest = manifest | {batch_id: 1}
        self._publish(table, version + 1, manifest)
        self._merge_newest(table)
        return batch_id

    def keep(self, table: Table, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back from storage, so downstream steps do not recompute it."""
        batch_id = self.write(table, df)
        return self._current(table, [batch_id] if batch_id else [])

    def missing(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table."""
        return (
            df.join(self.read(table), list(table.key), "left_anti")
            if self.exists(table)
            else df
        )

    def write_new(self, table: Table, df: DataFrame) -> None:
        """Insert the rows of ``df`` whose key is not yet in the table."""
        self.write(table, self.missing(table, df))

    def update(
        self, table: Table, df: DataFrame, among: DataFrame | None = None
    ) -> None:
        """Upsert only the keys whose rows have changed, and delete keys in ``among`` that have no rows in ``df``."""
        if self.exists(table):
            key_cols = list(table.key)
            df = stage(table.shape(df))
            keys_df = (
                df.select(key_cols)
                if among is None
                else df.select(key_cols).union(among.select(key_cols))
            )
            df = _compute_changes(table, self.pick(table, keys_df), df)
        self.write(table, df)

    def merge(
        self, table: Table, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert the result of applying ``merge_fn`` to new and existing rows with the same keys, if it has changed.

        ``merge_fn`` must accept its own output and ignore duplicates, so that batching, ordering and replays do not
        affect the result.
        """
        df = merge_fn(df)
        if self.exists(table):
            df = stage(table.shape(df))
            existing_df = self.pick(table, df)
            df = _compute_changes(
                table, existing_df, table.shape(merge_fn(existing_df.unionByName(df)))
            )
        self.write(table, df)

    def recall(
        self,
        table: Table,
        requests: DataFrame,
        fetch: Callable[[DataFrame], Iterable[DataFrame]],
    ) -> DataFrame:
        """Return cached rows for the requested keys, first writing each batch ``fetch`` yields for the cache misses."""
        table_existed = self.exists(table)
        for responses_df in fetch(self.missing(table, requests)):
            self.write(table, responses_df)
        return (
            self.pick(table, stage(requests.select(*table.key)))
            if table_existed
            else self.read(table)
        )

    def compact(self, table: Table) -> int | None:
        """Compact the table's current rows into a single batch and return its ID."""
        version, manifest = self._manifest(table)
        batch_id = self._store(table, self.read(table), manifest, rebalance=True)
        if batch_id:
            self._publish(table, version + 1, {batch_id: sum(manifest.values())})
        return batch_id

    def _merge_newest(self, table: Table) -> None:
        version, manifest = self._manifest(table)
        recent_ids = list(manifest)[-MERGED_BATCHES:]
        if (
            len(recent_ids) == MERGED_BATCHES
            and manifest[recent_ids[0]] <= manifest[recent_ids[-1]]
        ):
            merged_id = self._store(
                table, self._newest(table, recent_ids), manifest, rebalance=True
            )
            older_batches = {
                batch_id: writes
                for batch_id, writes in manifest.items()
                if batch_id < recent_ids[0]
            }
            self._publish(
                table,
                version + 1,
                older_batches | {merged_id: sum(map(manifest.get, recent_ids))},
            )
            self._merge_newest(table)

    def _current(self, table: Table, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            return self.spark.range(0).limit(0).to(table.fields)
        df = self._newest(table, batch_ids)
        return table.shape(
            df if table.write_once else df.filter(f"{_TOMBSTONE} IS NULL")
        )

    def _newest(self, table: Table, batch_ids: Sequence[int]) -> DataFrame:
        df = self._scan(table, batch_ids)
        if len(batch_ids) == 1 or table.write_once:
            return df
        # Exclude the first batch from the aggregation: it supersedes nothing and usually holds most of the table.
        latest_batch_df = (
            df.filter(f"batch > {batch_ids[0]}")
            .groupBy(*table.key)
            .agg(F.expr("max(batch) AS newest"))
        )
        return df.join(latest_batch_df, list(table.key), "left").filter(
            "newest IS NULL OR batch = newest"
        )

    def _scan(self, table: Table, batch_ids: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{table.schema}, {_TOMBSTONE} boolean, batch bigint"
        )
        paths = [self.path(f"{table.name}/batch={batch_id}") for batch_id in batch_ids]
        return reader.option("basePath", self.path(table.name)).parquet(*paths)

    def _store(
        self, table: Table, df: DataFrame, manifest: Manifest, rebalance: bool = False
    ) -> int | None:
        """Write ``df`` to a new, uncommitted batch and return its ID. If empty, delete the batch and return None."""
        candidates = count(max(manifest, default=0) + 1)
        batch_id = next(
            candidate
            for candidate in candidates
            if not self.has_path(f"{table.name}/batch={candidate}")
        )
        folder = self.path(f"{table.name}/batch={batch_id}")
        schema = StructType(
            [*table.fields, *(field for field in df.schema if field.name == _TOMBSTONE)]
        )
        df, partition_cols = df.selectExpr(*schema.names).to(schema), (
            [table.partition] if table.partition else []
        )
        # Rebalancing writes a small date partition as one file and splits a large one across tasks.
        df = (
            df.hint("rebalance", *partition_cols) if rebalance or partition_cols else df
        )
        df.write.mode("errorifexists").partitionBy(partition_cols).parquet(folder)
        if self._has_rows(folder):
            return batch_id
        file_system, hadoop_path = resolve_hadoop_path(self.spark, folder)
        file_system.delete(hadoop_path, True)
        return None

    def _has_rows(self, folder: str) -> bool:
        """Check for rows without a Spark job. Empty output has at most one file, so one Parquet footer is enough."""
        file_system, hadoop_path = resolve_hadoop_path(self.spark, folder)
        entries = (
            entry
            for entry in file_system.listStatus(hadoop_path)
            if entry.getPath().getName()[0] not in "_."
        )
        first = next(entries, None)
        second = next(entries, None)
        if first is None or second is not None or first.isDirectory():
            return first is not None
        parquet_reader = self.spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
        return (
            not parquet_reader.readFooter(self.spark._jsc.hadoopConfiguration(), first)
            .getBlocks()
            .isEmpty()
        )

    def _manifest(self, table: Table) -> tuple[int, Manifest]:
        """Return the latest version and manifest. Versions are contiguous, so exponential search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self.has_path(_manifest_path(table, version))

        cached_version, manifest = self._last_seen.get(table.name, (0, {}))
        step = next(
            1 << power for power in count() if is_missing(cached_version + (1 << power))
        )
        if step == 1:
            return cached_version, manifest
        version = (
            bisect_left(
                range(cached_version + step),
                True,
                cached_version + step // 2,
                key=is_missing,
            )
            - 1
        )
        file_system, hadoop_path = resolve_hadoop_path(
            self.spark, self.path(_manifest_path(table, version))
        )
        stream = file_system.open(hadoop_path)
        try:
            manifest = dict(json.loads(stream.readAllBytes()))
        finally:
            stream.close()
        self._last_seen[table.name] = version, manifest
        return version, manifest

    def _publish(self, table: Table, version: int, manifest: Manifest) -> None:
        file_system, hadoop_path = resolve_hadoop_path(
            self.spark, self.path(_manifest_path(table, version))
        )
        temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(list(manifest.items())).encode())
        finally:
            stream.close()
        if file_system.exists(hadoop_path) or not file_system.rename(
            temp_path, hadoop_path
        ):
            raise RuntimeError(f"Another job is writing to {self.path(table.name)}.")
        self._last_seen[table.name] = version, manifest


def _manifest_path(table: Table, version: int) -> str:
    return f"{table.name}/_manifests/{version}.json"


def _compute_changes(
    table: Table, existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return the incoming rows for new or changed keys, plus a tombstone for each key found only in ``existing_df``."""
    key_cols = list(table.key)
    row_json = F.to_json(
        F.struct(*table.fields.names),
        {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
    new_df = incoming_df.select(
        *key_cols, F.sha2(row_json, 256).alias("_content"), F.lit(1).alias("_sign")
    )
    old_df = existing_df.select(*key_cols, F.sha2(row_json, 256), F.lit(-1))
    diff_df = (
        new_df.union(old_df)
        .groupBy(*key_cols, "_content")
        .agg(F.sum("_sign").alias("_sign"))
        .filter("_sign != 0")
    )
    changes_df = (
        diff_df.select(key_cols)
        .distinct()
        .join(incoming_df.withColumn("_kept", F.lit(True)), key_cols, "left")
    )
    return changes_df.withColumn(
        _TOMBSTONE, F.expr("CASE WHEN _kept IS NULL THEN true END")
    ).drop("_kept")
