"""Helpers for starting ``foreachBatch`` queries and replaying stored tables as streams."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadre.runtime import new_scratch_path
from cuadre.sources import files


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    The query triggers every ``interval``. Without an interval, it processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def replay(
    df: DataFrame,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay ``df`` through a streaming job in random batches, so rows arrive late and duplicates span batches.

    ``start_query`` takes the stream and a checkpoint path. The job stops after each batch and resumes from
    the checkpoint.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    source_dir = f"{scratch_dir}/feed"
    df.withColumn("wave", F.floor(F.rand(seed=0) * num_batches)).write.partitionBy(
        "wave"
    ).parquet(staging_dir)
    files.make_folder(spark, source_dir)
    for batch_dir in files.glob_paths(spark, f"{staging_dir}/wave=*"):
        files.move_into(spark, batch_dir, source_dir)
        stream = spark.readStream.schema(df.schema).parquet(
            source_dir, recursiveFileLookup=True
        )
        start_query(stream, f"{scratch_dir}/checkpoint").awaitTermination()


def split_into_ordered_batches(
    df: DataFrame, sort_keys: Sequence[str], num_batches: int = 3
) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of ``sort_keys``, using a small sample to roughly balance their sizes."""
    sample = sorted(
        df.select(*sort_keys).orderBy(F.xxhash64(*sort_keys)).take(100 * num_batches)
    )
    boundaries = [
        sample[len(sample) * i // num_batches] for i in range(1, num_batches) if sample
    ]

    def is_at_or_after(boundary: Row) -> Column:
        literals = (
            F.lit(str(boundary[name])).cast(df.schema[name].dataType).alias(name)
            for name in sort_keys
        )
        return F.struct(*sort_keys) >= F.struct(*literals)

    boundary_predicates = [F.lit(True), *map(is_at_or_after, boundaries), F.lit(False)]
    return [df.filter(lower & ~upper) for lower, upper in pairwise(boundary_predicates)]
