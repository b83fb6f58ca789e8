"""No table that grows with the feeds is sent whole to every machine; the rows here are made up."""

from __future__ import annotations

import datetime as dt
import json

from tickstream import schemas
from tickstream.operators.asof import last_prices
from tickstream.plans.board import news_price_impact
from tickstream.session import new_work_dir

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_moments_are_not_copied_to_every_machine(spark):
    trades = spark.createDataFrame(
        [("A", float(m), NOON + dt.timedelta(minutes=m), 0, m) for m in range(9)],
        "ticker string, price double, event_time timestamp, partition int, offset long",
    )
    points = spark.createDataFrame([("x", "A", NOON, NOON + dt.timedelta(minutes=5, seconds=1))], "url string, ticker string, since timestamp, until timestamp")
    found = last_prices(points, trades, ["url"])
    assert [tuple(r) for r in found.collect()] == [("x", 5.0)]
    assert "Broadcast" not in plan_of(found)


def test_price_impact_sorts_articles_with_trades(spark):
    root = new_work_dir(spark, "impact-test")
    trade = {"ticker": "A", "price": 2.0, "trade_timestamp": int(NOON.timestamp() * 1000) - 60_000}
    article = {"ticker": "A", "headline": "h", "url": "u", "published_at": int(NOON.timestamp())}
    for name, value in (("trade_feed", trade), ("news_feed", article)):
        spark.createDataFrame([(b"A", json.dumps(value).encode(), "t", 0, 0, NOON, 0)], schemas.FEED_RECORD).write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([("h", 1.0)], schemas.LEXICON).write.parquet(f"{root}/lexicon.parquet")
    found = news_price_impact(spark, root)
    assert [(r["url"], r["price_before"], r["price_after"]) for r in found.collect()] == [("u", 2.0, None)]
    joins = [line for line in plan_of(found).splitlines() if "Join" in line and "_slot" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
