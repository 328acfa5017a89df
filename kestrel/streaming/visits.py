"""Browsing sessions from the stream of page views.

A view that arrives long after it happened goes to a table of its own. The others are joined to sessions,
micro-batch by micro-batch. A session that no view on time can reach any more is stored as finished and its
views are forgotten; only the views of sessions that may still grow are kept for the next micro-batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.rental import moment

VISIT_SCHEMA = "visit_id bigint, renter_id bigint, film_id bigint, visit_time timestamp_ntz, received_time timestamp_ntz"
VIEWS = "visit_id bigint, renter_id bigint, film_id bigint, visit_time timestamp_ntz"
OPEN_VIEWS = f"{VIEWS}, started timestamp_ntz, ended timestamp_ntz"
SESSIONS = "renter_id bigint, started timestamp_ntz, ended timestamp_ntz, views bigint, films bigint"
VIEW_COLUMNS = ["visit_id", "renter_id", "film_id", "visit_time"]


def minutes(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(n))


def sessions_of(views: dict[int, tuple[int, int]], gap: int) -> dict[int, dict[int, tuple[int, int]]]:
    """The rule of ``with_sessions`` for a few views in memory (id: time, film): views by session, keyed by its first time."""
    found: dict[int, dict[int, tuple[int, int]]] = {}
    last = None
    for visit, (time, film) in sorted(views.items(), key=lambda view: view[1][0]):
        if last is None or time - last > gap:
            started = time
            found[started] = {}
        found[started][visit] = (time, film)
        last = time
    return found


def with_sessions(views: DataFrame, gap_minutes: int) -> DataFrame:
    """``views`` with the first and last time of their session. More than the gap between two views begins a new one."""
    in_order = Window.partitionBy("renter_id").orderBy("visit_time")
    before = F.lag("visit_time").over(in_order)
    begins = before.isNull() | (F.col("visit_time") > before + minutes(gap_minutes))
    return (views.withColumn("begin", F.when(begins, F.col("visit_time")))
            .withColumn("started", F.max("begin").over(in_order)).drop("begin")
            .withColumn("ended", F.max("visit_time").over(Window.partitionBy("renter_id", "started"))))


def summed_up(views: DataFrame) -> DataFrame:
    """One row per session of ``views``, which have their session's times."""
    per_film = views.groupBy("renter_id", "started", "ended", "film_id").agg(F.count(F.lit(1)).alias("n"))
    return per_film.groupBy("renter_id", "started", "ended").agg(F.sum("n").alias("views"), F.count("film_id").alias("films"))


def follow_visits(spark: SparkSession, source: str, work: str, gap_minutes: int = 30, late_minutes: int = 60) -> None:
    """Process the view files that arrived since the last call, which must be in order of ``received_time``.

    A repeated micro-batch reads what the one before it left and overwrites its own results.
    """
    late = F.col("received_time") > F.col("visit_time") + minutes(late_minutes)

    def follow(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.where(late).write.mode("overwrite").parquet(f"{work}/late/batch={batch_id}")
        received = batch.agg(F.max("received_time")).first()[0]
        views = batch.where(~late & F.col("renter_id").isNotNull()).select(*VIEW_COLUMNS)
        if batch_id:
            last = (batch_id - 1) % 2
            earlier = session.read.parquet(f"{work}/clock/slot={last}").first()["received"]
            received = max((time for time in (earlier, received) if time), default=None)
            if earlier:  # an older view is a repeated delivery, and its session may be forgotten
                views = views.where(F.col("visit_time") >= moment(earlier) - minutes(late_minutes))
            views = views.unionByName(session.read.schema(OPEN_VIEWS).parquet(f"{work}/open/slot={last}").select(*VIEW_COLUMNS))
        known = with_sessions(views.dropDuplicates(["renter_id", "visit_id"]), gap_minutes).persist(StorageLevel.MEMORY_AND_DISK)
        # Views on time that are still to come are at most the lateness older than the newest arrival.
        over = (F.lit(False) if received is None else
                F.col("ended") + minutes(gap_minutes) < moment(received) - minutes(late_minutes))
        try:
            known.where(~over).write.mode("overwrite").parquet(f"{work}/open/slot={batch_id % 2}")
            summed_up(known.where(over)).write.mode("overwrite").parquet(f"{work}/finished/batch={batch_id}")
        finally:
            known.unpersist()
        session.createDataFrame([(batch_id, received)], "batch bigint, received timestamp_ntz").write.mode("overwrite").parquet(
            f"{work}/clock/slot={batch_id % 2}")
    (spark.readStream.schema(VISIT_SCHEMA).parquet(source).writeStream.foreachBatch(follow)
     .option("checkpointLocation", f"{work}/progress").trigger(availableNow=True).start().awaitTermination())


def sessions(spark: SparkSession, work: str) -> DataFrame:
    """All sessions so far, open ones included."""
    last = spark.read.parquet(f"{work}/clock").agg(F.max("batch")).first()[0]
    finished = spark.read.schema(f"{SESSIONS}, batch bigint").parquet(f"{work}/finished").where(F.col("batch") <= last).drop("batch")
    return finished.unionByName(summed_up(spark.read.schema(OPEN_VIEWS).parquet(f"{work}/open/slot={last % 2}")))


def late_views(spark: SparkSession, work: str) -> DataFrame:
    """The views set aside because they arrived too late, each once."""
    return spark.read.schema(VISIT_SCHEMA).parquet(f"{work}/late").dropDuplicates(["visit_id"])
