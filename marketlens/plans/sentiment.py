"""Sentiment of social-media posts about markets and their outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.tables import read_markets, read_table

MARKET_LINK = r"https://markets\.test/m/([a-z0-9-]+)"
WORD = r"[\p{L}\p{Nd}]+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _phrase(words: Column) -> Column:
    """Words with a space on both sides of each, so that whole words match."""
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def market_sentiment(posts: DataFrame, terms: DataFrame, markets: DataFrame) -> DataFrame:
    """Per market and outcome: posts that name the outcome, and how positive they are.

    A post belongs to its market or, without one, to those its text links. Its
    score sums the weights of its words outside links.
    """
    linked = F.array_distinct(F.regexp_extract_all("text", F.lit(MARKET_LINK), F.lit(1)))
    read = posts.select("post_id", F.when(F.col("market_slug").isNotNull(), F.array("market_slug")).otherwise(linked).alias("slugs"),
                        _words(F.regexp_replace("text", MARKET_LINK, " ")).alias("words"))
    weights = terms.select(F.lower("term").alias("word"), "weight")
    scores = (read.select("post_id", F.explode("words").alias("word")).join(weights, "word")
              .groupBy("post_id").agg(F.sum("weight").alias("score")))
    labels = F.try_variant_get(F.try_parse_json("outcomes"), "$", "array<string>")
    outcomes = (markets.where(F.col("market_slug").isNotNull()).select("market_slug", F.explode(labels).alias("outcome"))
                .where("outcome is not null").distinct().withColumn("label", _words(F.col("outcome"))).where("size(label) > 0"))
    about = (read.select("post_id", F.explode("slugs").alias("market_slug"), _phrase(F.col("words")).alias("said"))
             .join(outcomes, "market_slug").where(F.contains("said", _phrase(F.col("label")))))
    score = F.coalesce("score", F.lit(0))
    return (about.join(scores, "post_id", "left").groupBy("market_slug", "outcome")
            .agg(F.count("*").alias("posts"), F.count_if(score > 0).alias("positive_posts"),
                 F.count_if(score < 0).alias("negative_posts"), F.avg(score).alias("mean_score")))


def market_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    return market_sentiment(read_table(spark, folder, "social_posts"), read_table(spark, folder, "sentiment_terms"),
                            read_markets(spark, folder))
