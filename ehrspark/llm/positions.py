"""Places of rows in a global order, worked out without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ehrspark.llm.storage import stored


def with_positions(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``position``, from 0 by ``order`` within ``group``, and ``group_size``; NULLs come first.

    The rows are dealt into ranges and sorted there, then stored with their place; the number of rows of each
    group before a range follows from one count per group and range. Rows that tie take places in any
    order. Columns named like the results are replaced.
    """
    placed = rows.drop("position", "group_size").repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = stored(placed.withColumn("_at", F.monotonically_increasing_id()), "positions").withColumn("_range", F.shiftright("_at", 33))
    counts = placed.groupBy(F.col(group).alias("_group"), "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    every, before = Window.partitionBy("_group"), Window.partitionBy("_group").orderBy("_range")
    counts = counts.select(
        "_group", F.col("_range").alias("_of"), (F.sum("_n").over(before) - F.col("_n") - F.col("_first")).alias("_shift"), F.sum("_n").over(every).alias("group_size")
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of"))
    return placed.join(counts, same).withColumn("position", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_group", "_of", "_shift")
