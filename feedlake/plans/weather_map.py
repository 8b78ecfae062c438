"""The hourly weather map: a temperature for every active location and hour.

A location's own current forecast counts first. Hours without one are estimated from the
forecasts of places nearby, the nearer the weightier. Estimates never enter other estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import wall_clock_to_utc
from feedlake.operators.spatial import neighbours_within
from feedlake.plans.raw_zone import SPAN
from feedlake.plans.weather import cleaned_hours, latest_forecast
from feedlake.session import work_dir
from feedlake.sources.tables import read_raw

#: Places further away say nothing about a location's temperature.
MAX_KM = 1500.0


def forecast_days(current: DataFrame, places: DataFrame) -> DataFrame:
    """(``city``, ``day``, ``temps``): each place's forecasts of a UTC day as a map from hour to temperature.

    Of several forecast hours that fall within one UTC hour, the latest counts.
    """
    seconds = F.unix_timestamp(wall_clock_to_utc(F.col("forecast_hour"), F.col("timezone")))
    hours = (current.join(places.select("city", "timezone"), "city")
             .select("city", F.floor(seconds / 3600).alias("hour_no"), "forecast_hour", F.col("temp_c").cast("double").alias("temp_c"))
             .where(F.col("hour_no").isNotNull())
             .groupBy("city", "hour_no").agg(F.max_by("temp_c", "forecast_hour").alias("temp_c")))
    entry = F.struct(F.pmod("hour_no", F.lit(24)).cast("int").alias("hour"), "temp_c")
    return (hours.groupBy("city", F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("hour_no") / 24).cast("int")).alias("day"))
            .agg(F.map_from_entries(F.collect_list(entry)).alias("temps")))


def temperature_map(current: DataFrame, locations: DataFrame, start: str, end: str, max_km: float = MAX_KM) -> DataFrame:
    """(``day``, ``city``, ``hour_utc``, ``temp_c``, ``origin``, ``neighbours``) for every active location and UTC hour.

    ``current`` holds one forecast per ``city`` and ``forecast_hour``; cities of ``locations``
    are unique. ``origin`` tells a ``forecast`` from an estimate (``nearby``) and a hole that
    stays (``none``). Other places weigh 1 / distance squared; if some lie at the very same
    point, only these count, equally.

    A day of a place is one row with up to 24 temperatures, so the join with its neighbours
    moves days and not hours, and only hours that are missing are unpacked.
    """
    places = locations.where("active")
    known = forecast_days(current, places)
    every_day = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day")
    days = (places.select("city", every_day).join(known, ["city", "day"], "left")
            .withColumn("missing", F.array_except(F.sequence(F.lit(0), F.lit(23)), F.coalesce(F.map_keys("temps"), F.array().cast("array<int>")))))
    seen = (days.where(F.size("missing") > 0).select("city", "day", "missing")
            .join(neighbours_within(places, "city", ("latitude", "longitude"), max_km), "city")
            .join(known.select(F.col("city").alias("neighbour"), "day", "temps"), ["neighbour", "day"])
            .select("city", "day", "distance_km", "temps", F.explode(F.array_intersect("missing", F.map_keys("temps"))).alias("hour"))
            .withColumn("temp", F.element_at("temps", F.col("hour"))))
    weight, here = 1 / F.pow(F.nullif("distance_km", F.lit(0.0)), F.lit(2)), F.col("distance_km") == 0
    estimates = seen.groupBy("city", "day", "hour").agg(
        F.coalesce(F.avg(F.when(here, F.col("temp"))), F.sum(F.col("temp") * weight) / F.sum(weight)).alias("estimate"),
        F.coalesce(F.nullif(F.count_if(here), F.lit(0)), F.count(F.lit(1))).cast("int").alias("counted"))
    hours = days.select("city", "day", "temps", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    own = F.element_at("temps", F.col("hour"))
    return hours.join(estimates, ["city", "day", "hour"], "left").select(
        "day", "city", F.timestamp_seconds(F.unix_date("day").cast("long") * 86400 + F.col("hour") * 3600).alias("hour_utc"),
        F.coalesce(own, "estimate").alias("temp_c"),
        F.when(own.isNotNull(), "forecast").when(F.col("counted").isNotNull(), "nearby").otherwise("none").alias("origin"),
        F.coalesce("counted", F.lit(0)).alias("neighbours"))


def weather_map_hourly(spark: SparkSession, source_dir: str, target: str | None = None, start: str = SPAN[0], end: str = SPAN[1]) -> DataFrame:
    """Write the map of all hours from ``start`` to ``end`` as a table with one partition per UTC day and return it."""
    target = target or work_dir(spark, "weather_map")
    hours = temperature_map(latest_forecast(cleaned_hours(spark, source_dir)), read_raw(spark, source_dir, "locations"), start, end)
    (hours.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(target))
    return spark.read.schema(hours.schema).parquet(target).select("city", "hour_utc", "temp_c", "origin", "neighbours")
