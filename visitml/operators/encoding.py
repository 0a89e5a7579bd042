"""Feature encoding learned from training rows.

- Numeric features: ``(x - mean) / deviation`` with the population deviation
  of the training rows; NULL values and constant features give 0.
- String and boolean features: one 0/1 indicator per training value. NULL
  and "" are separate values; booleans are the texts "true" and "false". A
  value never seen in training gives all zeros.

The encoding is learned with two aggregations: one global pass for the
numeric moments and one grouped count of (feature, value) pairs. The values
stay a table, the vocabulary, which numbers them; rows are joined with it to
be encoded, so no value has to come to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitml.sources.working import written


@dataclass
class NumericStats:
    rows: int
    mean: float | None
    deviation: float | None


@dataclass
class Encoding:
    """``vocabulary`` has one row per category value: feature, value, rows and
    its number from 0 below ``values``. It is None without categories."""

    numeric: dict[str, NumericStats] = field(default_factory=dict)
    vocabulary: DataFrame | None = None
    values: int = 0
    rows: int = 0


def category_text(df: DataFrame, name: str) -> Column:
    """A categorical feature as text, so booleans and strings share one form."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.StringType,)):
        return F.col(name)
    if isinstance(dtype, (T.BooleanType, T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.col(name).cast("string")
    raise TypeError(f"feature {name} has type {dtype.simpleString()}, which is neither text, boolean nor integer")


def check_numeric(df: DataFrame, name: str) -> None:
    dtype = df.schema[name].dataType
    if not isinstance(dtype, T.NumericType):
        raise TypeError(f"numeric feature {name} has type {dtype.simpleString()}")


def learn_encoding(df: DataFrame, numeric: list[str], categorical: list[str]) -> Encoding:
    for name in numeric:
        check_numeric(df, name)
    moments = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(numeric):
        moments += [F.avg(F.col(name).cast("double")).alias(f"m{i}"),
                    F.stddev_pop(F.col(name).cast("double")).alias(f"s{i}")]
    first = df.agg(*moments).first()
    enc = Encoding(rows=int(first["_rows"]))
    for i, name in enumerate(numeric):
        mean, dev = first[f"m{i}"], first[f"s{i}"]
        enc.numeric[name] = NumericStats(enc.rows, None if mean is None else float(mean),
                                         None if dev is None or math.isnan(dev) else float(dev))
    if categorical:
        pairs = F.array(*[F.struct(F.lit(name).alias("feature"), category_text(df, name).alias("value"))
                          for name in categorical])
        counts = (df.select(F.explode(pairs).alias("p")).select("p.*")
                    .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows")))
        enc.vocabulary, enc.values = numbered(counts)
    return enc


def numbered(values: DataFrame) -> tuple[DataFrame, int]:
    """Add a ``number`` from 0 without gaps to every row, and count the rows.

    Rows are first numbered within the partition that writes them; then only
    the partitions' sizes are needed to put them one behind the other.
    """
    placed = written(values.withColumn("_place", F.monotonically_increasing_id()), "vocabulary")
    part = F.shiftright("_place", 33).cast("int")
    sizes = {row["part"]: row["n"] for row in placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    before, total = [], 0
    for k in range(max(sizes, default=-1) + 1):
        before.append(total)
        total += sizes.get(k, 0)
    starts = F.lit(before or [0])
    number = F.element_at(starts, part + 1) + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("number", number.cast("long")).drop("_place"), total


def join_values(df: DataFrame, values: DataFrame, features: list[str], column: str) -> tuple[DataFrame, list[Column]]:
    """Look up ``column`` of a table of category values for each feature of every row.

    Returns the rows with further columns and, in the features' order, the
    columns that hold the findings; values that the table lacks give NULL. Small
    tables are broadcast by their known size, large ones are joined by shuffling.
    """
    found = []
    for k, name in enumerate(features):
        own = values.where(F.col("feature") == name).select(F.col("value").alias(f"_value{k}"), F.col(column).alias(f"_found{k}"))
        df = df.join(own, category_text(df, name).eqNullSafe(F.col(f"_value{k}")), "left").drop(f"_value{k}")
        found.append(F.col(f"_found{k}"))
    return df, found


def encoding_table(spark, enc: Encoding) -> DataFrame:
    """The encoding as rows: feature, value, rows, mean, deviation."""
    rows = [(name, None, s.rows, s.mean, s.deviation) for name, s in enc.numeric.items()]
    schema = "feature string, value string, rows bigint, mean double, deviation double"
    table = spark.createDataFrame(rows, schema)
    if enc.vocabulary is None:
        return table
    nothing = F.lit(None).cast("double")
    return table.unionByName(enc.vocabulary.select("feature", "value", "rows", nothing.alias("mean"), nothing.alias("deviation")))


def standardized(name: str, mean: float | None, deviation: float | None) -> Column:
    """``(x - mean) / deviation``; 0 for NULL values and constant features."""
    if mean is None or not deviation:
        return F.lit(0.0)
    z = (F.col(name).cast("double") - F.lit(mean)) / F.lit(deviation)
    return F.coalesce(z, F.lit(0.0))
