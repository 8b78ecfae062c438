"""Countries day by day: population, forecast temperatures and news side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions import normalised_elements
from feedlake.functions.arrays import strip_space
from feedlake.operators.latest import latest_by_key
from feedlake.plans.countries import cleaned_countries
from feedlake.plans.news import articles, keep_article
from feedlake.plans.raw_zone import SPAN
from feedlake.plans.weather import cleaned_hours, latest_forecast
from feedlake.sources.tables import read_raw


def country_key(name: Column) -> Column:
    """The form in which country names of all feeds are compared."""
    return F.lower(strip_space(name))


def as_of_days(versions: DataFrame, key: str, day: str, start: str, end: str, values: list[str]) -> DataFrame:
    """The ``values`` that hold for each ``key`` on each day: those of its latest version up to then.

    ``versions`` has one row per key and ``day``. Each is placed on the first day it holds and
    carried forward, so no row meets more than one other.
    """
    placed = latest_by_key(versions.withColumn("_at", F.greatest(F.col(day), F.lit(start))), [key, "_at"], [F.col(day)], values)
    days = F.transform(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end))), lambda d: d.cast("string"))
    grid = versions.select(key).distinct().select(key, F.explode(days).alias(day))
    held = placed.select(key, F.col("_at").alias(day), F.struct(*values).alias("_held"))
    until = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(held, [key, day], "left").withColumn("_held", F.last("_held", True).over(until))
            .select(key, day, *[F.col("_held")[v].alias(v) for v in values]))


def country_daily_overview(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1]) -> DataFrame:
    """One row per country and day from ``start`` to ``end``: region and population as of that
    day, the range of the current forecast over its registered cities, and the kept articles
    that name it."""
    facts = cleaned_countries(spark, source_dir, extra=["fetched_at"]).select(
        country_key(F.col("country_name")).alias("country"), F.col("ingestion_date").alias("day"), "fetched_at", "population", "region")
    latest = facts.groupBy("country", "day").agg(F.max(F.struct("fetched_at", "population")).alias("_best"))
    daily = (facts.join(latest, ["country", "day"]).where(F.struct("fetched_at", "population") == F.col("_best"))
             .groupBy("country", "day", "population").agg(F.min("region").alias("region")))
    places = read_raw(spark, source_dir, "locations").select("city", country_key(F.col("country")).alias("country"))
    weather = (latest_forecast(cleaned_hours(spark, source_dir)).join(places, "city")
               .groupBy("country", F.to_date("forecast_hour").cast("string").alias("day"))
               .agg(F.countDistinct("city").alias("cities"), F.min("temp_c").alias("min_temp_c"), F.max("temp_c").alias("max_temp_c")))
    named = articles(read_raw(spark, source_dir, "news_responses")).where(keep_article()).select(
        F.explode(normalised_elements(F.col("country"))).alias("country"), F.col("ingestion_date").alias("day"))
    news = named.groupBy("country", "day").agg(F.count(F.lit(1)).alias("articles"))
    return (as_of_days(daily, "country", "day", start, end, ["region", "population"])
            .join(weather, ["country", "day"], "left").join(news, ["country", "day"], "left")
            .select("day", "country", "region", "population", F.coalesce("cities", F.lit(0)).alias("cities"),
                    "min_temp_c", "max_temp_c", F.coalesce("articles", F.lit(0)).alias("articles")))
