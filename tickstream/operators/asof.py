"""The last trade of a ticker up to some moment, for many moments at once.

Sorting a ticker's trades and moments together would put a busy ticker into one
task.  Instead time is cut into short slots, and each slot keeps its last trade.  A
moment looks at the trades of its own slot one by one, and at the last trade of
each slot before it: every join key holds one ticker and one slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.time import MICROS_PER_SECOND, floor_div
from tickstream.operators.bars import arrival_rank

SLOT_SECONDS = 60


def last_prices(points: DataFrame, trades: DataFrame, keys: Sequence[str], price_col: str = "price") -> DataFrame:
    """``keys`` of each point with the ``price_col`` of its last trade; points without one are absent.

    ``points`` has ``ticker`` and the moments ``since`` and ``until``, both
    inclusive; ``trades`` has ``ticker``, ``price``, ``event_time``, ``partition``
    and ``offset``.  The last trade is the greatest by time, partition and
    offset.  Null tickers, prices and times never match.
    """
    slot = SLOT_SECONDS * MICROS_PER_SECOND
    order = ["event_time", "partition", "offset", "price"]
    timed = trades.where(F.col("price").isNotNull() & F.col("event_time").isNotNull() & F.col("ticker").isNotNull())
    timed = timed.select("ticker", *order, floor_div(F.unix_micros("event_time"), slot).alias("_slot"))
    rank = arrival_rank("event_time", SLOT_SECONDS)
    ends = timed.withColumn("_rank", rank).groupBy("ticker", "_slot").agg(*(F.max_by(c, "_rank").alias(c) for c in order))

    first, last = (floor_div(F.unix_micros(c), slot) for c in ("since", "until"))
    own = points.select(*keys, "ticker", "since", "until", last.alias("_slot"))
    earlier = points.where(first < last).select(*keys, "ticker", "since", "until", F.explode(F.sequence(first, last - 1)).alias("_slot"))

    # a point has a row for each slot that it looks back on, which size estimates do not
    # know: Spark would send them all to every machine, so both sides are sorted instead
    def inside(side: DataFrame, found: DataFrame) -> DataFrame:
        return side.hint("merge").join(found, ["ticker", "_slot"]).where(F.col("event_time").between(F.col("since"), F.col("until")))

    seen = inside(own, timed).unionByName(inside(earlier, ends))
    return seen.groupBy(*keys).agg(F.max(F.struct(*order))["price"].alias(price_col))


def prices_at(points: DataFrame, trades: DataFrame, moment_col: str, reach_seconds: int, price_col: str = "price") -> DataFrame:
    """Every row of ``points`` with the price of its ticker's last trade in the ``reach_seconds`` up to ``moment_col``.

    Both ends are inclusive; the price is null without a trade.  ``trades`` is as
    in ``last_prices``.  This form suits as many points as trades: time is cut
    into chunks of the reach, each trade also serves the chunk after its own, and one
    running pass over each ticker and chunk carries the last trade along.
    """
    reach = reach_seconds * MICROS_PER_SECOND
    timed = trades.where(F.col("price").isNotNull() & F.col("event_time").isNotNull() & F.col("ticker").isNotNull())
    chunk = floor_div(F.unix_micros("event_time"), reach)
    trade = F.struct(F.col("event_time").alias("at"), F.col("partition").cast("long").alias("partition"), "offset", "price")
    values = timed.select("ticker", F.col("event_time").alias("_at"), trade.alias("_trade"), F.explode(F.array(chunk, chunk + 1)).alias("_chunk"))
    asked = points.withColumns({"_at": F.col(moment_col), "_chunk": floor_div(F.unix_micros(moment_col), reach), "_asked": F.lit(True)})
    both = asked.unionByName(values, allowMissingColumns=True)
    # of rows at one moment the trades come first, in their own order
    order = ["_at", F.col("_asked").isNotNull(), "_trade"]
    running = Window.partitionBy("ticker", "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_last", F.last("_trade", ignorenulls=True).over(running)).where("_asked")
    near = F.col("_last.at") >= F.col(moment_col) - F.expr(f"INTERVAL {reach_seconds} SECONDS")
    return found.select(*points.columns, F.when(near, F.col("_last.price")).alias(price_col))
