"""Operators that need rows in order: running totals, latest earlier matches, overlaps and ranks by time.

Plain window functions give each group to one task. Here the ordered rows are cut into ranges of about
equal size, whatever the groups; each range is worked on alone, and a small table with one row per range
carries over what the ranges before it add up to. One group may thus hold any share of the rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import scratch_path

RANGE = "_range"
RANGE_ROWS = 1_000_000


def in_ranges(df: DataFrame, order: list[str], ranges: int | None = None) -> DataFrame:
    """``df`` with ``_range``: rows are numbered by ranges of ``order``, from 0, in about equal parts.

    The rows are written to the shared folder and read back, so that every later step sees the same ranges.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "ordered-ranges")
    count = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(count, *order).withColumn(RANGE, F.spark_partition_id()).write.parquet(path)
    return spark.read.parquet(path)


def running_totals(df: DataFrame, order: list[str], values: dict[str, Column], ranges: int | None = None) -> DataFrame:
    """``df`` with, for each name in ``values``, the sum of its column over this row and all before it.

    ``order`` must tell all rows apart. Totals per range come first, then their own running sums, one
    number per range and value; no task sees more rows than a range.
    """
    named = df.select("*", *(value.alias(f"_{name}") for name, value in values.items()))
    rows = in_ranges(named, order, ranges)
    earlier = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(RANGE).agg(*(F.sum(f"_{name}").alias(f"_{name}") for name in values)).select(
        RANGE, *(F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}") for name in values))
    so_far = Window.partitionBy(RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(F.broadcast(before), RANGE).select(
        *df.columns, *((F.sum(f"_{name}").over(so_far) + F.col(f"_before_{name}")).alias(name) for name in values))


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, tie: str,
               match: str = "match", ranges: int | None = None) -> DataFrame:
    """Every row of ``left`` with the latest row of ``right`` of the same ``key`` that is not later, as a struct.

    Among several at that time the one with the greatest ``tie`` counts; without any, ``match`` is NULL. Rows
    without a key match nothing. Rows of both sides are put in order of key and time and cut into ranges.
    Within a range the match is the last right row before. Only the first key of a range can have rows
    in earlier ranges; its latest right row there is carried over.
    """
    lefts = left.select(F.col(key).alias("_key"), F.col(left_time).alias("_time"), F.lit(1).alias("_side"),
                        F.lit(None).cast(right.schema[tie].dataType).alias("_tie"), F.struct(*left.columns).alias("_left"),
                        F.lit(None).cast(right.schema).alias("_right"))
    rights = right.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(right_time).alias("_time"), F.lit(0).alias("_side"), F.col(tie).alias("_tie"),
        F.lit(None).cast(left.schema).alias("_left"), F.struct(*right.columns).alias("_right"))
    order = ["_time", "_side", "_tie"]
    rows = in_ranges(lefts.union(rights), ["_key", *order], ranges)

    last = F.struct("_key", *order)
    tails = rows.where("_side = 0").groupBy(RANGE).agg(F.max("_key").alias("_key"), F.max_by("_right", last).alias("_right"))
    heads = rows.groupBy(RANGE).agg(F.min("_key").alias("_key"))
    borders = heads.select(RANGE, "_key", F.lit(0).alias("_end"), F.lit(None).cast(right.schema).alias("_right")).union(
        tails.select(RANGE, "_key", F.lit(1), "_right"))
    earlier = Window.partitionBy("_key").orderBy(RANGE, "_end").rowsBetween(Window.unboundedPreceding, -1)
    carried = borders.withColumn("_carried", F.last("_right", ignorenulls=True).over(earlier)).where(
        "_end = 0 AND _carried IS NOT NULL").select(RANGE, "_key", "_carried")

    so_far = Window.partitionBy(RANGE, "_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("_found", F.last("_right", ignorenulls=True).over(so_far)).where("_side = 1")
    return found.join(F.broadcast(carried), [RANGE, "_key"], "left").select(
        "_left.*", F.coalesce("_found", "_carried").alias(match))


def overlapping_pairs(spans: DataFrame, key: str, width_days: int = 30) -> DataFrame:
    """All pairs of ``spans`` (key, id, start, end) of one key that overlap, each once.

    A span lasts from ``start`` up to, but not including, ``end``, or for ever if that is NULL; one that lasts no
    time overlaps nothing. ``first_id`` begins earlier (at the same time: has the smaller id). Time is cut into
    buckets of ``width_days``. The earlier span of a pair stands in every bucket it reaches, the later one
    only in that of its start, so a pair meets in one bucket and a busy key is spread over many.
    """
    lasting = spans.where("end IS NULL OR end > start")
    latest = lasting.agg(F.max("start")).first()[0]
    if latest is None:
        latest = "1970-01-01"
    horizon = F.lit(str(latest)).cast("timestamp_ntz")

    def bucket(time: Column) -> Column:
        return F.floor(F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")) / width_days).cast("int")
    reach = F.explode(F.sequence(bucket(F.col("start")), bucket(F.least(F.coalesce("end", horizon), horizon)))).alias("bucket")
    a = lasting.select(key, reach, F.col("id").alias("first_id"), F.col("start").alias("first_start"), F.col("end").alias("first_end"))
    b = lasting.select(key, bucket(F.col("start")).alias("bucket"), F.col("id").alias("second_id"), "start", "end")
    order = (F.col("first_start") < F.col("start")) | ((F.col("first_start") == F.col("start")) & (F.col("first_id") < F.col("second_id")))
    return a.join(b, [key, "bucket"]).where(order & (F.col("first_end").isNull() | (F.col("start") < F.col("first_end")))).select(
        key, "first_id", "second_id", F.col("start").alias("overlap_start"), F.least("first_end", "end").alias("overlap_end"))


def larger_before(times: np.ndarray, values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the weight of all rows with a smaller time, and of those among them with a greater value.

    Values are compared bit by bit from the top: a value is greater where the first different bit is set. Rows
    that agree in the higher bits stand together in order of time, so running sums count the set bits before.
    """
    order = np.argsort(times, kind="stable")
    ranks = np.unique(values, return_inverse=True)[1]
    earlier, larger = np.zeros(len(times), np.int64), np.zeros(len(times), np.int64)
    for bit in range(int(ranks.max(initial=0)).bit_length(), -1, -1):
        order = order[np.argsort(ranks[order] >> (bit + 1), kind="stable")]
        group, time, set_ = ranks[order] >> (bit + 1), times[order], ranks[order] >> bit & 1
        new_group = np.append(True, group[1:] != group[:-1])[:len(order)]
        new_time = new_group | np.append(True, time[1:] != time[:-1])[:len(order)]
        at = np.arange(len(order))
        first, moment = (np.maximum.accumulate(np.where(new, at, 0)) for new in (new_group, new_time))
        ones = np.concatenate([[0], np.cumsum(weights[order] * set_)])
        larger[order] += np.where(set_ == 0, ones[moment] - ones[first], 0)
        if new_group.sum() == 1:  # all rows stand together: the same sums over all weights
            total = np.concatenate([[0], np.cumsum(weights[order])])
            earlier[order] = total[moment]
    return earlier, larger


def counts_before(df: DataFrame, time: str, value: str, ranges: int | None = None) -> DataFrame:
    """For each distinct (``time``, ``value``) of ``df``, how many rows are ``earlier``, and how many of those ``larger``.

    Rows of one moment are not earlier than each other. Equal rows are counted first, so a moment takes at most one row
    per value. Within a range of times the counts come from one sort; the rows of earlier ranges are
    known from a table of counts per range and value. Suits values of a bounded domain, such as prices.
    """
    parts = ranges or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.count() // RANGE_ROWS + 1)
    rows = in_ranges(df.groupBy(time, value).agg(F.count(F.lit(1)).alias("_n")), [time], parts)

    per_range = rows.groupBy(RANGE, value).agg(F.sum("_n").alias("_n"))
    every = rows.select(value).distinct().select(value, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(RANGE))
    ranges_before = Window.partitionBy(value).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    greater = Window.partitionBy(RANGE).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    before = (every.join(per_range, [RANGE, value], "left").withColumn("_before", F.coalesce(F.sum("_n").over(ranges_before), F.lit(0)))
              .withColumn("_larger", F.coalesce(F.sum("_before").over(greater), F.lit(0)))
              .withColumn("_earlier", F.sum("_before").over(Window.partitionBy(RANGE))).where("_n IS NOT NULL")
              .select(RANGE, value, "_earlier", "_larger"))

    def count(part: pa.Table) -> pa.Table:
        times = part[time].cast(pa.int64()).to_numpy()
        earlier, larger = larger_before(times, part[value].to_numpy(zero_copy_only=False), part["_n"].to_numpy())
        return part.drop_columns(["_n"]).append_column("earlier", pa.array(earlier)).append_column("larger", pa.array(larger))
    kinds = ", ".join(f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in (time, value, RANGE))
    inside = rows.select(time, value, RANGE, "_n").groupBy(RANGE).applyInArrow(count, f"{kinds}, earlier bigint, larger bigint")
    return inside.join(before, [RANGE, value]).select(time, value, (F.col("earlier") + F.col("_earlier")).alias("earlier"),
                                                      (F.col("larger") + F.col("_larger")).alias("larger"))
