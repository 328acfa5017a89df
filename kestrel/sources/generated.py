"""Generated tables: integer ranges and seeded synthetic tables.

Values are pure functions of the row id and the seed (64-bit xxHash), so the same parameters
give the same rows under any partitioning and any number of executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The generator's default domains: ten US states and six candy colours.
STATES = ["CA", "WA", "TX", "NV", "CO", "OR", "AZ", "WY", "NM", "UT"]
COLORS = ["Brown", "Blue", "Orange", "Yellow", "Green", "Red"]


def range_table(spark: SparkSession, start: int, end: int, name: str = "id") -> DataFrame:
    """Integers ``start <= id < end``, each once; empty when ``end <= start``."""
    return spark.range(start, max(start, end)).toDF(name)


def _draw(seed: int, stream: int, size: int) -> Column:
    """Uniform integer in [0, size) from the id, the seed and a per-column stream number."""
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(stream)), F.lit(size))


def choice(values: list[str], seed: int, stream: int) -> Column:
    """One of ``values``, drawn uniformly per id."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_draw(seed, stream, len(values)) + 1).cast("int"))


def bounded_int(low: int, high: int, seed: int, stream: int) -> Column:
    """Uniform integer in [low, high], both ends included."""
    return (F.lit(low) + _draw(seed, stream, high - low + 1)).cast("int")


def generate_table(spark: SparkSession, n: int, columns: dict[str, tuple], seed: int = 42) -> DataFrame:
    """``n`` rows with ids 0..n-1 and columns drawn independently per id.

    ``columns`` maps a name to ``("choice", values)`` or ``("int", low, high)``.
    """
    exprs = []
    for stream, (name, spec) in enumerate(columns.items(), start=1):
        if spec[0] == "choice":
            exprs.append(choice(list(spec[1]), seed, stream).alias(name))
        elif spec[0] == "int":
            exprs.append(bounded_int(spec[1], spec[2], seed, stream).alias(name))
        else:
            raise ValueError(f"unknown column kind {spec[0]!r}")
    return spark.range(0, max(0, n)).select("id", *exprs)


def candy_table(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """State, colour and a count from 10 to 100, the shape of the candy-count example data."""
    return generate_table(spark, n, {"state": ("choice", STATES), "color": ("choice", COLORS),
                                     "count": ("int", 10, 100)}, seed)
