"""Reminders for rentals that are not returned in time, from the stream of the rental log.

Each rental is checked once, at a moment that its first row sets. When the log has moved past that
moment, the rental's latest row up to then decides, whether or not another row of the rental ever comes.
Between micro-batches two tables are kept: the rentals that still wait, and those decided, as a later row
of theirs would otherwise pass for a first one and remind again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.rental import moment
from kestrel.streaming.rentals import RENTAL_SCHEMA

# ``reminded_at`` is NULL for a rental that was returned in time.
DECIDED = "rental_id bigint, renter_id bigint, inventory_id bigint, reminded_at timestamp_ntz"
# The latest row so far that counts for the rental, and the moment to decide.
WAITING = ("rental_id bigint, renter_id bigint, inventory_id bigint, returned boolean, last_update timestamp_ntz, "
           "due timestamp_ntz")


def latest_when_due(waiting: DataFrame, log: DataFrame, days: int) -> DataFrame:
    """``waiting`` with the rows of ``log`` taken in: per rental the latest row not after its moment."""
    due = F.greatest("last_update", F.col("rental_date") + F.make_dt_interval(F.lit(days)))
    rows = log.select("rental_id", "renter_id", "inventory_id", F.col("return_date").isNotNull().alias("returned"), "last_update",
                      F.lit(None).cast("timestamp_ntz").alias("due"), due.alias("own_due"))
    rental = Window.partitionBy("rental_id")
    known = waiting.withColumn("own_due", F.lit(None).cast("timestamp_ntz")).unionByName(rows).withColumn(
        "due", F.coalesce(F.max("due").over(rental), F.min_by("own_due", "last_update").over(rental)))
    latest = [F.max_by(name, "last_update").alias(name) for name in ("renter_id", "inventory_id", "returned")]
    return known.where("last_update <= due").groupBy("rental_id").agg(*latest, F.max("last_update").alias("last_update"), F.max("due").alias("due"))


def follow_returns(spark: SparkSession, source: str, work: str, days: int = 14) -> None:
    """Process the log files that arrived since the last call, which must be in order of ``last_update``.

    Rows of one moment may be cut between two calls: a rental is decided once the log is past its moment.
    A repeated micro-batch reads what the one before it left and overwrites its own results.
    """
    def decide(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        reached = batch.agg(F.max("last_update")).first()[0]
        waiting, log = session.createDataFrame([], WAITING), batch
        if batch_id:
            waiting = session.read.schema(WAITING).parquet(f"{work}/waiting/slot={(batch_id - 1) % 2}")
            decided = session.read.schema(f"{DECIDED}, batch bigint").parquet(f"{work}/decided").where(F.col("batch") < batch_id)
            log = batch.join(decided.select("rental_id"), "rental_id", "left_anti")
        latest = latest_when_due(waiting, log, days).persist(StorageLevel.MEMORY_AND_DISK)
        past = F.lit(False) if reached is None else F.col("due") < moment(reached)
        try:
            latest.where(~past).write.mode("overwrite").parquet(f"{work}/waiting/slot={batch_id % 2}")
            latest.where(past).select("rental_id", "renter_id", "inventory_id", F.when(~F.col("returned"), F.col("due")).alias("reminded_at")
                                      ).write.mode("overwrite").parquet(f"{work}/decided/batch={batch_id}")
        finally:
            latest.unpersist()
    (spark.readStream.schema(RENTAL_SCHEMA).parquet(source).writeStream.foreachBatch(decide)
     .option("checkpointLocation", f"{work}/progress").trigger(availableNow=True).start().awaitTermination())


def reminders(spark: SparkSession, work: str) -> DataFrame:
    """All reminders so far."""
    return spark.read.schema(DECIDED).parquet(f"{work}/decided").where(F.col("reminded_at").isNotNull()).select(
        "rental_id", "renter_id", "inventory_id", "reminded_at")
