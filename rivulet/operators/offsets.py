"""Audit of consumed offsets: which are missing between those present, and which are there more than once.

A partition may hold billions of records, so its offsets are looked at in ranges of fixed length; what
crosses from one range to the next is joined up from a few rows for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets looked at together.
RANGE = 1 << 20


def offset_audit(records: DataFrame, length: int = RANGE) -> DataFrame:
    """``topic, partition, kind, first_offset, last_offset``: each unbroken range of offsets, as long as can be.

    Of kind ``missing`` are ranges of which ``records`` (``topic, partition, offset``) hold nothing between the
    smallest and largest offset of their partition; of kind ``repeated`` those that it holds twice or more.
    """
    place = ["topic", "partition"]
    bucket = F.floor(F.col("offset") / length).alias("bucket")
    seen = records.groupBy(*place, "offset").agg((F.count("*") > 1).alias("repeated")).select("*", bucket)
    in_bucket = Window.partitionBy(*place, "bucket").orderBy("offset")
    along = Window.partitionBy(*place).orderBy("first_offset")

    # Steps from one offset to the next, within the buckets and from bucket to bucket.
    steps = seen.select(*place, F.lag("offset").over(in_bucket).alias("before"), F.col("offset").alias("after"))
    ends = seen.groupBy(*place, "bucket").agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    across = ends.select(*place, F.lag("last_offset").over(along).alias("before"), F.col("first_offset").alias("after"))
    missing = steps.union(across).where("after - before > 1").select(
        *place, F.lit("missing").alias("kind"), (F.col("before") + 1).alias("first_offset"), (F.col("after") - 1).alias("last_offset")
    )

    twice = seen.where("repeated").withColumn("run", F.col("offset") - F.row_number().over(in_bucket))
    bounds = F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    runs = twice.groupBy(*place, "bucket", "run").agg(*bounds)
    at_edge = (F.pmod("first_offset", F.lit(length)) == 0) | (F.pmod("last_offset", F.lit(length)) == length - 1)
    goes_on = F.coalesce(F.lag("last_offset").over(along) == F.col("first_offset") - 1, F.lit(False))
    edges = runs.where(at_edge).withColumn("starts", (~goes_on).cast("int")).withColumn("run", F.sum("starts").over(along))
    joined = edges.groupBy(*place, "run").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
    repeated = runs.where(~at_edge).select(*place, "first_offset", "last_offset").unionByName(joined.drop("run"))
    return missing.unionByName(repeated.withColumn("kind", F.lit("repeated")))
