"""Country facts: cleaning, versioned history and day-over-day comparisons.

Each daily fetch lists every country once (with occasional exact repeats).
Cleaning flattens the name struct, takes the first listed time zone as the
primary one, and drops unnamed, uncounted or unmeasured countries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions import first_element
from feedlake.functions.arrays import strip_space
from feedlake.operators.rules import lower_bound, required
from feedlake.plans.common import stamp, write_snapshot
from feedlake.schemas import CLEAN_COUNTRIES
from feedlake.session import run_clock, work_dir
from feedlake.sources.merge import merge_history
from feedlake.sources.tables import read_raw

ATTRIBUTES = ["official_name", "region", "subregion", "primary_timezone"]


def keep_country() -> Column:
    """A country is kept when it has a common name, a non-negative population and an
    area (a negative area passes)."""
    return (required(F.col("country_name"), F.col("population"), F.col("area"))
            & lower_bound(F.col("population"), 0))


def clean_countries(records: DataFrame, at: datetime, extra: Sequence[str] = ()) -> DataFrame:
    """Flat country rows in the cleaned column order."""
    flat = records.select(
        F.col("name.common").alias("country_name"), F.col("name.official").alias("official_name"),
        "region", "subregion", "population", "area",
        first_element(F.col("timezones")).alias("primary_timezone"), "ingestion_date", *extra,
    )
    return stamp(flat.where(keep_country()), at).select(*CLEAN_COUNTRIES.fieldNames(), *extra)


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "country_records")


def cleaned_countries(spark: SparkSession, source_dir: str, at: datetime | None = None,
                      extra: Sequence[str] = ()) -> DataFrame:
    return clean_countries(_records(spark, source_dir), run_clock(spark, at), extra)


def clean_countries_job(spark: SparkSession, source_dir: str, at: datetime | None = None,
                        target: str | None = None) -> DataFrame:
    """Clean every country fetch and write one countries snapshot partition per
    ingestion day (replacing only those days); returns the snapshot read back."""
    cleaned = cleaned_countries(spark, source_dir, at)
    target = target or work_dir(spark, "countries")
    return write_snapshot(spark, cleaned, target, CLEAN_COUNTRIES, "countries", read_raw(spark, source_dir, "country_records"))


def daily_countries(cleaned_with_fetch: DataFrame) -> DataFrame:
    """One row per country name (exact text) and day: the latest fetch, ties by the
    smallest attributes."""
    latest_fetch = cleaned_with_fetch.groupBy("country_name", "ingestion_date").agg(
        F.max("fetched_at").alias("_f"))
    at_latest = cleaned_with_fetch.join(latest_fetch, ["country_name", "ingestion_date"]).where(
        F.col("fetched_at") == F.col("_f"))
    cols = [*ATTRIBUTES, "population", "area", "fetched_at"]
    best = at_latest.groupBy("country_name", "ingestion_date").agg(
        F.min(F.struct(*[F.col(c) for c in cols])).alias("_b"))
    return best.select("country_name", "ingestion_date", *[F.col("_b")[c].alias(c) for c in cols])


def chosen_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_countries(cleaned_countries(spark, source_dir, extra=["fetched_at"]))


def merge_countries(cleaned_with_fetch: DataFrame, target: str) -> DataFrame:
    """Merge cleaned countries with their ``fetched_at`` into the history at ``target``; returns all versions."""
    rows = cleaned_with_fetch.select("country_name", "ingestion_date", "fetched_at", *ATTRIBUTES, "population", "area")
    return merge_history(rows, target, ["country_name"], "ingestion_date", ATTRIBUTES, F.substring("ingestion_date", 1, 7),
                         F.col("ingestion_date"), daily_countries)


def country_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge versions of each country's official name, region, subregion and primary
    time zone into a history table (days as versions' bounds); returns the table."""
    return merge_countries(cleaned_countries(spark, source_dir, extra=["fetched_at"]), target or work_dir(spark, "country_history"))


def country_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's countries compared with the previous day present: added, removed
    and changed names (names compared exactly, null equal to null)."""
    d = chosen_daily(spark, source_dir).cache()
    w = Window.orderBy("ingestion_date")
    # One row per day present, so this window without partitions stays tiny.
    pairs = (d.select("ingestion_date").distinct()
             .select("ingestion_date", F.lag("ingestion_date").over(w).alias("prev_date"))
             .where(F.col("prev_date").isNotNull()))
    compared = [*ATTRIBUTES, "population", "area"]
    cur = d.join(pairs, "ingestion_date")
    prev = d.select("country_name", F.col("ingestion_date").alias("prev_date"),
                    *[F.col(c).alias(f"p_{c}") for c in compared])
    both = cur.join(prev, ["country_name", "prev_date"], "left")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(f"p_{c}"))
    seen_before = F.col("p_area").isNotNull() | F.col("p_population").isNotNull()
    forward = both.groupBy("ingestion_date").agg(
        F.count(F.when(~seen_before, 1)).alias("added"),
        F.count(F.when(seen_before & ~same, 1)).alias("changed"))
    gone = (prev.join(pairs, "prev_date")
            .join(d.select("country_name", "ingestion_date"), ["country_name", "ingestion_date"], "left_anti")
            .groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("removed")))
    return (pairs.join(forward, "ingestion_date", "left").join(gone, "ingestion_date", "left")
            .select("ingestion_date", "prev_date",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["added", "removed", "changed"]]))


def region_population_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries and population per day by region and subregion, with region
    subtotals and a world total."""
    d = chosen_daily(spark, source_dir)
    g = (d.rollup("ingestion_date", "region", "subregion")
         .agg(F.count(F.lit(1)).alias("countries"), F.sum("population").alias("population"),
              F.grouping_id().alias("_g")))
    level = F.when(F.col("_g") == 0, "subregion").when(F.col("_g") == 1, "region").when(F.col("_g") == 3, "all")
    return g.where(F.col("_g") <= 3).select("ingestion_date", level.alias("level"), "region", "subregion",
                                            "countries", "population")


def timezone_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and listed time zone, how many distinct (trimmed) country names
    observe it, using every listed zone."""
    r = _records(spark, source_dir).where(F.col("name.common").isNotNull())
    z = r.select("ingestion_date", strip_space(F.col("name.common")).alias("n"),
                 F.explode(F.array_distinct(F.filter("timezones", lambda x: x.isNotNull()))).alias("timezone"))
    return z.groupBy("ingestion_date", "timezone").agg(F.countDistinct("n").alias("countries"))


def country_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region of every country name key (trimmed, lower-cased): the region of the
    cleaned row with the latest day, ties by the smallest region text."""
    c = cleaned_countries(spark, source_dir).select(
        F.lower(strip_space(F.col("country_name"))).alias("name_key"), "ingestion_date", "region")
    best = c.groupBy("name_key").agg(F.max("ingestion_date").alias("_d"))
    at_best = c.join(best, "name_key").where(F.col("ingestion_date") == F.col("_d"))
    return at_best.groupBy("name_key").agg(F.min("region").alias("region"))
