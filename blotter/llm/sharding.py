"""Contiguous, byte-balanced shards from global prefix sums.

Rows are ranged by their order column into many small partitions. The bytes and
rows of each partition are added up, a running sum over those few totals gives
each partition its place in the whole, and a running sum inside the partition
does the rest. The global byte position of a row's middle then decides its
shard: shard ``k`` covers the ``k``-th equal share of all bytes. So no task sees
more than one partition, and a shard misses its target by half a row at each
end at most.

Equal order values are told apart by the row's digest; rows equal in both are
interchangeable. Null order values come first, null or empty texts count as
``overhead`` bytes, and an empty table gives no shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.storage import stored


def byte_shards(
    docs: DataFrame, n_shards: int, order: str = "doc_id", text: str = "text", overhead: int = 8, partitions: int | None = None
) -> DataFrame:
    """``order``, ``size``, ``digest`` (CRC-32 of the text), ``shard`` and the row's gapless ``slot`` in it."""
    partitions = partitions or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(order).alias("place"),
        (F.octet_length(value) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(value).alias("digest"),
        F.monotonically_increasing_id().alias("tie"),
    )
    ranged = rows.repartitionByRange(partitions, "place", "digest", "tie").withColumn("part", F.spark_partition_id())
    ranged = stored(ranged, "shards")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    within = Window.partitionBy("part").orderBy("place", "digest", "tie").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        ranged.withColumn("end", F.sum("size").over(within))
        .withColumn("number", F.count("*").over(within))
        .join(F.broadcast(offsets), "part")  # one row per partition
        .withColumn("middle", F.col("bytes_before") + F.col("end") - F.expr("size div 2"))
        .withColumn("number", F.col("rows_before") + F.col("number") - 1)
        .withColumn("shard", F.expr(f"cast(least(middle * {n_shards} div all_bytes, {n_shards - 1}) as int)"))
        .select("place", "size", "digest", "shard", "number")
    )
    placed = stored(placed, "shards")
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(  # one row per shard
        F.col("place").alias(order), "size", "digest", "shard", (F.col("number") - F.col("first")).alias("slot")
    )
