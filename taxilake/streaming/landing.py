"""Rides of the topic in a lake table, each once, however often its message was sent.

A producer that is not sure of an answer sends its message again: the same
text, in any partition, at any later time. Equal texts have equal pickup days,
so a micro-batch is compared with the stored rides of its own days alone. A
batch writes only into folders of its own and replaces them when it is run
again, so a stop at any point neither loses nor repeats a ride, and no stored
file is ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.time import wall_clock_from_millis
from taxilake.operators import writers
from taxilake.operators.dedup import keep_first
from taxilake.session import work_path
from taxilake.sources.tables import read_table
from taxilake.streaming.jobs import stop_after
from taxilake.streaming.rides import ARRIVAL_ORDER, RIDE_FIELDS, RIDE_SCHEMA, decode_rides
from taxilake.streaming.topic import file_stream, publish_topic_files

DAY, BATCH = "pickup_date", "batch_id"
# A ride is known by the MD5 of its message text.
STORED = ("kafka_partition bigint, msg_offset bigint, produced_at timestamp_ntz, message_key binary, "
          + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RIDE_SCHEMA.fields) + f", {DAY} date, {BATCH} bigint")


class RideLanding:
    """The landed rides under one folder, by pickup day and the batch that brought them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def land(self, messages: DataFrame, batch_id: int) -> None:
        """Store the rides of a micro-batch that are not stored yet; messages without a text hold no ride."""
        keyed = messages.where("value is not null").withColumn("message_key", F.unhex(F.md5("value")))
        rides = decode_rides(keep_first(keyed, ["message_key"], ARRIVAL_ORDER), keep=[*ARRIVAL_ORDER, "message_key"])
        rides = rides.withColumn(DAY, F.to_date(wall_clock_from_millis("lpep_pickup_datetime")))
        rides, days = writers.stage_partitioned(rides.select(*ARRIVAL_ORDER, "message_key", *RIDE_FIELDS, DAY), DAY)
        known = days & writers.stored_partitions(self.spark, self.path, DAY)
        if known:
            # An earlier copy may arrive in a later batch. It is stored too, and readers take the first one.
            stored = writers.read_partitions(self.spark, self.path, DAY, known, STORED).where(F.col(BATCH) != batch_id)
            stored = stored.select(F.col("message_key").alias("stored_key"), F.struct(*ARRIVAL_ORDER).alias("stored_at"))
            landed = (F.col("message_key") == F.col("stored_key")) & (F.col("stored_at") <= F.struct(
                "produced_at", F.col("kafka_partition").cast("bigint"), "msg_offset"))
            rides = rides.join(stored, landed, "left_anti")
        (rides.withColumn(BATCH, F.lit(batch_id).cast("bigint")).hint("rebalance", DAY)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY, BATCH).parquet(self.path))

    def rides(self) -> DataFrame:
        """One row per ride, with the place of its first message."""
        stored = self.spark.read.schema(STORED).parquet(self.path)
        return keep_first(stored, [DAY, "message_key"], ARRIVAL_ORDER).select("kafka_partition", "msg_offset", *RIDE_FIELDS, DAY)

    def start(self, source: DataFrame, checkpoint: str, trigger: str | None = "10 seconds"):
        """Land a stream of messages; ``trigger=None`` takes what is available and stops."""
        writer = source.writeStream.foreachBatch(self.land).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()


LANDED_RIDES_SQL = """
SELECT CAST(kafka_partition AS BIGINT) AS kafka_partition, msg_offset, CAST(json_extract(value, '$.PULocationID') AS INT) AS PULocationID,
       CAST(json_extract(value, '$.DOLocationID') AS INT) AS DOLocationID, CAST(json_extract(value, '$.trip_distance') AS DOUBLE) AS trip_distance,
       CAST(json_extract(value, '$.total_amount') AS DOUBLE) AS total_amount,
       CAST(json_extract(value, '$.lpep_pickup_datetime') AS BIGINT) AS lpep_pickup_datetime,
       CAST(json_extract(value, '$.lpep_dropoff_datetime') AS BIGINT) AS lpep_dropoff_datetime,
       CAST(json_extract(value, '$.passenger_count') AS DOUBLE) AS passenger_count, CAST(json_extract(value, '$.tip_amount') AS DOUBLE) AS tip_amount,
       CAST(make_timestamp(lpep_pickup_datetime * 1000) AS DATE) AS pickup_date
FROM ride_messages_multi
QUALIFY row_number() OVER (PARTITION BY value ORDER BY produced_at, kafka_partition, msg_offset) = 1
"""


def land_ride_stream_job(spark: SparkSession, base: str, chunks: int = 4) -> DataFrame:
    """Land the topic from a stream that is stopped midway and started again from its checkpoint."""
    root = work_path(spark, "landed_rides")
    publish_topic_files(spark, read_table(spark, base, "ride_messages_multi"), f"{root}/topic", chunks)
    landing = RideLanding(spark, f"{root}/rides")
    stop_after(landing.start(file_stream(spark, f"{root}/topic", 1), f"{root}/checkpoint", "1 second"), chunks // 2)
    landing.start(file_stream(spark, f"{root}/topic", 1), f"{root}/checkpoint", None).awaitTermination()
    return landing.rides()
