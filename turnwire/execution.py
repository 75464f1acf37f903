"""Helpers for controlling Spark execution: checkpointing, partitioning, joins and concurrent actions."""

import re
import tempfile
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum number of 64-bit key hashes that `semi_join` and `deduplicate_by_key` broadcast.
MAX_BROADCAST_KEYS = 2_000_000
# Arrow batch size limit that `limit_arrow_batch_size` sets for Python workers.
PYTHON_BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="turnwire-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a PyArrow URI. As in Spark, a path without a scheme uses the cluster's default file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, str(path))
    uri = file_system.makeQualified(hadoop_path).toUri()
    scheme = {"s3a": "s3"}.get(uri.getScheme(), uri.getScheme())
    return f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}"


def stage(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def repartition_small_scan(frame: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` if it has too few partitions to use the cores. Large inputs are never shuffled."""
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(num_cores, key)
        if 2 * frame.rdd.getNumPartitions() <= num_cores
        else frame
    )


def limit_arrow_batch_size(frame: DataFrame) -> DataFrame:
    """Limit Arrow batches of large binary or text rows to about `PYTHON_BATCH_BYTES`. A larger row is never split.

    A Python worker holds several copies of each batch, and by default batches grow with the task's input up to 64 MB.
    The limit is a session-level setting, so it stays set on the DataFrame's session. An existing value is preserved.
    """
    conf = frame.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, PYTHON_BATCH_BYTES)
    return frame


def with_column_evaluated_once(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Spark inlines a plain projection into each filter that references it and may re-evaluate it for each row of a
    downstream join. Wrapping the expression in a generator prevents both.
    """
    return frame.withColumn(name, F.explode(F.array(value)))


def skew_aware_join(
    frame: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate over the same keys so that Spark can split a hot key across tasks.

    AQE splits a skewed partition only if both sides come directly from a shuffle, but the aggregate is already
    partitioned by the keys. Adding their hash as a join key forces an extra shuffle of the aggregate, the small side.
    """
    frame, agg_df = (
        side.withColumn("_key_hash", F.hash(*keys)) for side in (frame, agg_df)
    )
    return frame.join(agg_df, [*keys, "_key_hash"], how).drop("_key_hash")


def semi_join(
    frame: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Filter a table of large binary or text rows to the keys in ``keys_df``, which should be cheap to count.

    If ``keys_df`` has at most ``max_keys`` rows, its key hashes are broadcast to prune rows before the shuffle.
    """
    keys_df = keys_df.select(
        *[F.col(key).cast(frame.schema[key].dataType) for key in keys]
    )
    if keys_df.count() <= max_keys:
        key_hashes = F.broadcast(keys_df.select(F.xxhash64(*keys).alias("_wanted")))
        frame = frame.join(
            key_hashes, F.xxhash64(*keys) == F.col("_wanted"), "left_semi"
        )
    return frame.join(keys_df, list(keys), "left_semi")


def deduplicate_by_key(
    frame: DataFrame, key: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Deduplicate a table of large binary or text rows by ``key``, assuming rows with the same key are identical.

    Duplicate keys are found from the key column alone. If there are at most ``max_keys``, only their rows are shuffled.
    """
    partitioning = (
        frame._jdf.queryExecution().sparkPlan().outputPartitioning().toString()
    )
    if re.fullmatch(rf"hashpartitioning\({key}#\w+, \d+\)", partitioning):
        # Already partitioned by the key (e.g. by `repartition_small_scan`), so duplicates are co-located.
        return frame.dropDuplicates([key])
    duplicate_hashes = (
        frame.groupBy(F.xxhash64(key).alias("_repeated"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    num_duplicate_keys = duplicate_hashes.count()
    if num_duplicate_keys > max_keys:
        return frame.dropDuplicates([key])
    if not num_duplicate_keys:
        return frame
    duplicate_hashes = F.broadcast(duplicate_hashes)
    is_duplicate = F.xxhash64(key) == F.col("_repeated")
    deduplicated = frame.join(
        duplicate_hashes, is_duplicate, "left_semi"
    ).dropDuplicates([key])
    return frame.join(duplicate_hashes, is_duplicate, "left_anti").unionByName(
        deduplicated
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results. Errors are raised after all finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
