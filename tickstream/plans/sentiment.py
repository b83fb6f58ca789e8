"""Jobs that score news text with the lexicon-sum sentiment rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream import schemas
from tickstream.functions.text import article_text
from tickstream.functions.time import utc_date
from tickstream.operators import dedup, rules, sentiment
from tickstream.plans.feeds import news
from tickstream.sources.decode import decode_news_records
from tickstream.sources.tables import read_feed, read_lexicon, read_table


def sentiment_lexicon_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every news record's lexicon score of its headline and summary."""
    return sentiment.lexicon_scores(
        news(spark, root),
        read_lexicon(spark, root),
        article_text("headline", "summary"),
        ["partition", "offset"],
        carry=["ticker"],
    )


def ticker_sentiment_daily(spark: SparkSession, root: str) -> DataFrame:
    """Mean lexicon score of distinct articles per ticker and UTC publication day."""
    decoded = news(spark, root)
    articles = dedup.dedup_news_by_url(
        decoded.select("url", "partition", "offset", "ticker", "headline", "summary", "published_at", "received_at", "news_time")
    ).where(F.col("published_at").isNotNull())
    scored = sentiment.lexicon_scores(
        articles, read_lexicon(spark, root), article_text("headline", "summary"), ["url"], carry=["ticker", "news_time"]
    )
    return (
        scored.groupBy("ticker", utc_date("news_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.avg("score").alias("avg_score"),
            F.count(F.when(F.col("score") > 0, F.lit(1))).alias("positive"),
            F.count(F.when(F.col("score") < 0, F.lit(1))).alias("negative"),
        )
    )


def rule_sentiment_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every news record's rule-based score (negation, intensifiers, capitals, "but", "!")."""
    terms = rules.terms_of_lexicon(read_lexicon(spark, root))
    scored = rules.rule_scores(news(spark, root), terms, article_text("headline", "summary"), ["partition", "offset"], carry=["ticker"])
    return scored.select("partition", "offset", "ticker", "score")


def vader_sentiment_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every article of the wire topic scored by the same rules over the full list of sentiment terms."""
    wire = decode_news_records(read_feed(spark, root, "news_wire"))
    terms = read_table(spark, root, "sentiment_terms", schemas.SENTIMENT_TERMS)
    scored = rules.rule_scores(wire, terms, article_text("headline", "summary"), ["partition", "offset"], carry=["ticker"])
    return scored.select("partition", "offset", "ticker", "score")
