"""Set aside the messages that come too late for their window, and keep windows of all others.

A message's watermark is the greatest event time before it in the topic, minus the allowed
delay; it is late when its window had ended by then. That depends on offsets only, so the
same messages are late however the topic is cut into micro-batches.

Each micro-batch writes three things under its number: its late messages, the counts and
sums that it adds to windows, and the greatest event time so far, which the next batch
starts from. A batch that is repeated after a failure writes the same again, so nothing is
listed or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.streaming import messages

DELAY = "5 seconds"
OFFSETS_PER_STEP = 100_000
LATE = "offset bigint, event_time timestamp, watermark timestamp, window_start timestamp, PULocationID int, total_amount double"
ADDED = "window_start timestamp, PULocationID int, num_trips bigint, total_revenue double"


def with_watermark(events: DataFrame, before=None, delay: str = DELAY) -> DataFrame:
    """``events`` plus ``watermark``: the greatest event time at smaller offsets or ``before``, minus ``delay``.

    The running maximum is taken within steps of offsets; only one value per step is carried on to
    the next, so no task sees all events.
    """
    step = F.floor(F.col("offset") / OFFSETS_PER_STEP)
    stepped = events.withColumn("step", step)
    earlier = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    carried = stepped.groupBy("step").agg(F.max("event_time").alias("top")).select("step", F.max("top").over(earlier).alias("carried"))
    within = Window.partitionBy("step").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    greatest = F.greatest(F.max("event_time").over(within), F.col("carried"), F.lit(before).cast("timestamp"))
    return stepped.join(carried, "step").withColumn("watermark", greatest - F.expr(f"INTERVAL {delay}")).drop("step")


class LateMessages:
    """Late messages and zone windows of a topic, kept under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, size: str = "1 hour"):
        self.spark, self.folder, self.size = spark, folder.rstrip("/"), size

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch."""
        before = None
        if batch_id:
            before = self.spark.read.parquet(f"{self.folder}/greatest/batch={batch_id - 1}").first()["greatest"]
        events = messages.valid(messages.parse(batch)).select("offset", "event_time", "PULocationID", "total_amount").persist()
        try:
            window = F.window("event_time", self.size)
            marked = with_watermark(events, before).withColumn("window", window)
            late = F.coalesce(F.col("window.end") <= F.col("watermark"), F.lit(False))
            put = lambda df, name: df.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={batch_id}")
            put(marked.filter(late).select("offset", "event_time", "watermark", F.col("window.start").alias("window_start"),
                                           "PULocationID", "total_amount"), "late")
            put(marked.filter(~late).groupBy(F.col("window.start").alias("window_start"), "PULocationID").agg(
                F.count("*").alias("num_trips"), F.sum("total_amount").alias("total_revenue")), "windows")
            put(events.agg(F.greatest(F.max("event_time"), F.lit(before).cast("timestamp")).alias("greatest")), "greatest")
        finally:
            events.unpersist()

    def late(self) -> DataFrame:
        """One row per late message."""
        return self.spark.read.schema(LATE).parquet(f"{self.folder}/late").select(*LATE.replace(",", "").split()[::2])

    def windows(self) -> DataFrame:
        """Trips and revenue per window and zone of the messages in time."""
        return (self.spark.read.schema(ADDED).parquet(f"{self.folder}/windows").groupBy("window_start", "PULocationID")
                .agg(F.sum("num_trips").alias("num_trips"), F.sum("total_revenue").alias("total_revenue")))


def set_aside_late(topic: DataFrame, table: LateMessages, checkpoint: str) -> None:
    """Run the available part of a topic stream into ``table``; a restart goes on from ``checkpoint``."""
    query = (topic.writeStream.foreachBatch(table.add).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
