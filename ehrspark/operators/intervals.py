"""Days covered by date intervals: merged covers, overlaps of covers and totals per calendar year.

Intervals are half open, ``[start, stop)``, unless a function says otherwise.
None of these functions pairs intervals with each other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merged(intervals: DataFrame, keys: Sequence[str], first: str, last: str) -> DataFrame:
    """The fewest intervals that cover the same days per ``keys``, ``first`` and ``last`` day included.

    Intervals that overlap or follow each other without a free day become one.
    """
    order = Window.partitionBy(*keys).orderBy(first, last)
    reached = F.max(last).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col(first) > F.date_add(reached, 1)).cast("int"), F.lit(1))
    return (
        intervals.select(*keys, first, last)
        .withColumn("_opens", opens)
        .withColumn("_cover", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_cover")
        .agg(F.min(first).alias(first), F.max(last).alias(last))
        .drop("_cover")
    )


def overlaps(covers: DataFrame, owner: str, label: str, first: str, last: str) -> DataFrame:
    """Stretches of days that two labels of one owner both cover: ``owner, label_a, label_b, first, last``.

    ``covers`` holds disjoint covers per owner and label, both days included.
    ``label_a`` is the smaller label by code point. An owner's days are swept
    once in order: where a cover ends, it is matched with the covers still open,
    so the work follows the number of overlaps and not of all pairs. An owner's
    covers are sorted as one array, which one person's record bounds.
    """
    step = "struct<day:date,ends:boolean,label:string,first:date>"
    steps = (
        covers.select(
            F.col(owner),
            F.explode(
                F.array(
                    F.struct(F.col(first).alias("day"), F.lit(False).alias("ends"), F.col(label).alias("label"), F.col(first).alias("first")),
                    F.struct(F.col(last).alias("day"), F.lit(True).alias("ends"), F.col(label).alias("label"), F.col(first).alias("first")),
                )
            ).alias("step"),
        )
        .groupBy(owner)
        .agg(F.sort_array(F.collect_list("step")).cast(f"array<{step}>").alias("steps"))
    )
    found_type = "array<struct<label_a:string,label_b:string,first:date,last:date>>"
    start = F.struct(F.array().cast(f"array<{step}>").alias("open"), F.array().cast(found_type).alias("found"))

    def sweep(state: Column, now: Column) -> Column:
        others = F.filter(state["open"], lambda o: o["label"] != now["label"])
        met = F.transform(
            others,
            lambda o: F.struct(
                F.least(o["label"], now["label"]).alias("label_a"),
                F.greatest(o["label"], now["label"]).alias("label_b"),
                F.greatest(o["first"], now["first"]).alias("first"),
                now["day"].alias("last"),
            ),
        )
        return F.when(now["ends"], F.struct(others.alias("open"), F.concat(state["found"], met).alias("found"))).otherwise(
            F.struct(F.concat(state["open"], F.array(now)).alias("open"), state["found"].alias("found"))
        )

    swept = steps.select(owner, F.explode(F.aggregate("steps", start, sweep, lambda s: s["found"])).alias("o"))
    return swept.select(owner, "o.label_a", "o.label_b", "o.first", "o.last")


def per_year(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    stop: str,
    first_year: int,
    last_year: int,
    month: int = 7,
    day: int = 1,
) -> DataFrame:
    """Days covered in each year, and intervals that hold the year's fixed day, per ``keys``.

    One row per ``keys`` and year with ``days`` and ``on_day``; a NULL ``stop`` is
    open and an interval without a day adds nothing. Each interval is reduced to
    its two ends: the days it covers in a year are those before its stop less
    those before its start, so sums over the ends per year, run from the last
    year down, give all years without splitting any interval.
    """
    lower, upper = F.lit(dt.date(first_year, 1, 1)), F.lit(dt.date(last_year + 1, 1, 1))
    bounded = intervals.where(F.col(stop).isNull() | (F.col(stop) > F.col(start)))
    ends = bounded.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.greatest(lower, F.least(upper, F.col(start))).alias("at"), F.lit(-1).alias("sign")),
                F.struct(F.greatest(lower, F.least(upper, F.coalesce(F.col(stop), upper))).alias("at"), F.lit(1).alias("sign")),
            )
        ).alias("e"),
    )
    at, sign = F.col("e.at"), F.col("e.sign")
    past_day = at > F.make_date(F.year(at), F.lit(month), F.lit(day))
    sums = ends.groupBy(*keys, F.year(at).alias("year")).agg(
        F.sum(sign).alias("_ends"),
        F.sum(sign * (F.dayofyear(at) - 1)).alias("_days"),
        F.sum(sign * past_day.cast("int")).alias("_past"),
    )
    years = F.sequence(F.lit(first_year), F.lit(last_year + 1))
    grid = sums.select(*keys).distinct().withColumn("year", F.explode(years))
    same = F.lit(True)
    for c in (*keys, "year"):
        same = same & F.col(f"g.{c}").eqNullSafe(F.col(f"s.{c}"))
    dense = grid.alias("g").join(sums.alias("s"), same, "left").select("g.*", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("_ends", "_days", "_past")])
    later = F.coalesce(F.sum("_ends").over(Window.partitionBy(*keys).orderBy(F.desc("year")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    length = F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)), F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    return dense.select(
        *keys, "year", (later * length + F.col("_days")).alias("days"), (later + F.col("_past")).alias("on_day")
    ).where(F.col("year") <= last_year)
