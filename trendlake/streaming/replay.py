"""Replay a stored table through a streaming job for backfills or testing."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    percentile_approx,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trendlake.operators.relational import null_safe_join
from trendlake.plans import landing
from trendlake.scratch import intermediate_folder, materialize
from trendlake.session import (
    LISTING_PARALLELISM_KEY,
    ROCKSDB_STATE_SETTINGS,
    temporary_settings,
)
from trendlake.sources import storage
from trendlake.sources.archives import OpenedArchives
from trendlake.sources.files import list_files, move_files

BATCHES = 3


def replay(
    df: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    batches: int = BATCHES,
    order_by: str | None = None,
) -> None:
    """Stream ``df`` through ``job`` in several batches, restarting the query once midway.

    Batches are ordered by the timestamp column ``order_by``, if given. Otherwise rows are
    assigned round-robin, so that every batch has early and late rows from every source.
    """
    spark = df.sparkSession
    replay_dir = intermediate_folder(spark, "replay")
    pending_dir = f"{replay_dir}/waiting"
    input_dir = f"{replay_dir}/inbox"
    with_batch_number(df, batches, order_by).write.partitionBy("batch").parquet(
        pending_dir
    )
    storage.make_folder(input_dir)

    def deliver_batch(batch: int) -> None:
        source_dir = f"{pending_dir}/batch={batch}"
        target_dir = f"{input_dir}/{batch}"
        filesystem, path = storage.get_filesystem_and_path(source_dir)
        if not storage.exists(source_dir):
            return
        if filesystem.type_name in ("local", "hdfs"):
            filesystem.move(path, storage.get_filesystem_and_path(target_dir)[1])
        else:
            # Object stores can't rename a directory.
            move_files(list_files(spark, source_dir), source_dir, target_dir)

    stream_df = spark.readStream.schema(df.schema).parquet(
        input_dir, recursiveFileLookup=True
    )
    writer = job(stream_df).option("checkpointLocation", f"{replay_dir}/progress")
    _run_with_restart(
        spark, writer, [partial(deliver_batch, batch) for batch in range(batches)]
    )


def replay_files(
    files_df: DataFrame,
    input_dir: str,
    writer: DataStreamWriter,
    batches: int = BATCHES,
) -> DataFrame:
    """Deliver a file set's CSV files in batches to ``input_dir``, which the query monitors.

    The query is stopped while each batch is delivered, then restarted from its checkpoint.
    Returns the manifest of the copied files.
    """
    spark = files_df.sparkSession
    pending_dir = intermediate_folder(spark, "waiting")
    manifest_df = landing.land_files(files_df, pending_dir)
    landed_files_df = landing.landed_files(spark, pending_dir, "video")

    def deliver_batch(batch: int) -> None:
        batch_files_df = landed_files_df.where(
            f"pmod(xxhash64(file_name), {batches}) = {batch}"
        )
        move_files(batch_files_df, f"{pending_dir}/video", input_dir)

    _run_available_now_per_batch(spark, writer, deliver_batch, batches)
    return manifest_df


def replay_archives(
    archives_df: DataFrame,
    raw_zone: str,
    writer: DataStreamWriter,
    batches: int = BATCHES,
) -> None:
    """Land archive members in ``raw_zone`` in batches, like :func:`replay_files`.

    A member with multiple versions lands in the first batch and is overwritten by its latest
    version in a later batch.
    """
    opened_archives = OpenedArchives.of(archives_df)
    members_df = opened_archives.members.where("intact")
    batched_members_df = null_safe_join(
        members_df, landing.latest_members(members_df), ["member_name"]
    ).selectExpr(
        *members_df.columns,
        f"""CASE WHEN versions = 1 THEN pmod(xxhash64(member_name), {batches})
                 WHEN member.archive_id = archive_id AND member.position = position
                 THEN 1 + pmod(xxhash64(member_name), {batches - 1})
                 ELSE 0 END AS batch""",
    )
    batched_members_df = materialize(batched_members_df, "arrivals")

    def deliver_batch(batch: int) -> None:
        landing.land_members(
            opened_archives._replace(
                members=batched_members_df.where(f"batch = {batch}")
            ),
            raw_zone,
        )

    _run_available_now_per_batch(
        archives_df.sparkSession, writer, deliver_batch, batches
    )


def with_batch_number(
    df: DataFrame, batches: int, order_by: str | None = None
) -> DataFrame:
    """Add a zero-based ``batch`` column without shuffling the rows."""
    if order_by is None:
        return df.withColumn("batch", monotonically_increasing_id() % batches)
    epoch_seconds = unix_seconds(order_by)
    quantiles = [batch / batches for batch in range(1, batches + 1)]
    upper_bounds = (
        df.select(percentile_approx(epoch_seconds, quantiles)).first()[0] or []
    )
    bounds_exceeded = [
        (epoch_seconds > bound).cast("int") for bound in upper_bounds[:-1]
    ]
    return df.withColumn("batch", sum(bounds_exceeded, lit(0)))


def _run_with_restart(
    spark: SparkSession,
    writer: DataStreamWriter,
    delivery_callbacks: list[Callable[[], None]],
) -> None:
    """Deliver and process each batch, restarting the query from its checkpoint midway."""
    midpoint = (len(delivery_callbacks) + 1) // 2
    for run_callbacks in (delivery_callbacks[:midpoint], delivery_callbacks[midpoint:]):
        query = _start_query(spark, writer)
        try:
            for deliver_batch in run_callbacks:
                deliver_batch()
                query.processAllAvailable()
        finally:
            query.stop()


def _run_available_now_per_batch(
    spark: SparkSession,
    writer: DataStreamWriter,
    deliver_batch: Callable[[int], None],
    batches: int,
) -> None:
    writer = writer.option("checkpointLocation", intermediate_folder(spark, "progress"))
    for batch in range(batches):
        deliver_batch(batch)
        _start_query(spark, writer.trigger(availableNow=True)).awaitTermination()


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    # AQE doesn't coalesce a stream's state partitions, and each one writes files every batch.
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        **ROCKSDB_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": parallelism,
        LISTING_PARALLELISM_KEY: parallelism,
    }
    with temporary_settings(spark, settings):
        return writer.start()
