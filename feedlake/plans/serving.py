"""Publishing cleaned snapshots to the serving tables, and whole-day refreshes.

``publish`` is safe to rerun: for each table and day it compares the rows already
in the serving table with the loadable cleaned rows, skips a day that is fully
loaded, appends a day that is absent, and stops on a partly loaded day, which only
the database side can repair. Every dataset is conformed to its DDL before any row
is appended, so a schema error surfaces before the first write.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.plans import countries, crypto, news, weather
from feedlake.plans.common import log
from feedlake.plans.raw_zone import require_arrivals
from feedlake.schemas import CLEAN_TABLES
from feedlake.operators.reshape import union_all
from feedlake.session import run_clock, work_dir
from feedlake.sources.serving import Sink, TableSink, conform, length_violations, within_limits
from feedlake.sources.snapshots import DAY_COL, read_days, write_days
from feedlake.sources.tables import read_raw

#: Dataset name -> (raw table, cleaning transform).
DATASETS = {
    "weather": ("forecast_docs", weather.clean_weather_by_day),
    "news": ("news_responses", news.clean_news),
    "crypto": ("coin_quotes", crypto.clean_crypto),
    "countries": ("country_records", countries.clean_countries),
}

#: Datasets whose cleaning leaves the rows of a day together.
DEALT_BY_DAY = {"weather"}


def cleaned_datasets(spark: SparkSession, source_dir: str, at: datetime | None = None,
                     days: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """The cleaned rows of the four datasets (optionally only some days)."""
    at = run_clock(spark, at)
    out = {}
    for name, (raw_name, clean) in DATASETS.items():
        raw = read_raw(spark, source_dir, raw_name)
        if days is not None:
            raw = raw.where(F.col(DAY_COL).isin(list(days)))
        out[name] = clean(raw, at)
    return out


def conform_serving_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned country rows shaped to the countries serving table, leaving out rows
    with an over-long string."""
    rows = conform(cleaned_datasets(spark, source_dir)["countries"], "countries")
    return rows.where(within_limits("countries"))


def serving_length_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned string longer than its serving column's VARCHAR limit, per
    table, column and day, before anything is loaded."""
    parts = [length_violations(df, name) for name, df in cleaned_datasets(spark, source_dir).items()]
    return union_all(parts)


def publish(spark: SparkSession, cleaned: dict[str, DataFrame], sink: Sink,
            quarantine_root: str | None = None) -> DataFrame:
    """Load cleaned rows into the serving tables; returns rows now loaded and rows
    rejected per table and day."""
    conformed = {t: conform(df, t) for t, df in cleaned.items()}
    report = []
    for table, rows in conformed.items():
        fits = within_limits(table)
        # Reads just the day and the limited texts. Days are few, however many rows they hold.
        per_day = {r[0]: (r[1], r[2]) for r in rows.groupBy(DAY_COL).agg(F.count_if(fits), F.count_if(~fits)).collect()}
        existing = sink.day_counts(spark, table)
        partial = sorted(d for d, (n, _) in per_day.items() if existing.get(d, 0) not in (0, n))
        if partial:
            raise RuntimeError(f"serving table {table} holds a partial load for {partial}; "
                               "remove those days in the database and rerun")
        to_load = sorted(d for d, (n, _) in per_day.items() if n and d not in existing)
        if to_load:
            sink.append(rows.where(fits & F.col(DAY_COL).isin(to_load)), table)
        rejected = [d for d, (_, n) in per_day.items() if n]
        if quarantine_root is not None and rejected:
            # Replaces the rejected rows of every day that has some.
            write_days(rows.where(~fits & F.col(DAY_COL).isin(rejected)), f"{quarantine_root}/{table}", name=f"{table}_rejected")
        after = sink.day_counts(spark, table)
        report += [(table, d, after.get(d, 0), n) for d, (_, n) in sorted(per_day.items())]
        log.info("%s: %d days published", table, len(per_day))
    return spark.createDataFrame(report, "table_name string, ingestion_date string, rows bigint, rejected bigint")


def publish_serving(spark: SparkSession, source_dir: str, serving_root: str | None = None) -> DataFrame:
    """Load every cleaned day of the four datasets into the serving tables (a Parquet
    table sink under ``serving_root``), rerunnable; returns rows and rejected rows per
    table and day."""
    root = serving_root or work_dir(spark, "serving")
    return publish(spark, cleaned_datasets(spark, source_dir), TableSink(root), f"{root}/_rejected")


def dataset_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned rows per dataset and day (weather also per city), with day and
    overall totals."""
    parts = []
    for name, df in cleaned_datasets(spark, source_dir).items():
        if name == "weather":
            g = df.rollup(DAY_COL, "city").count()
        else:
            g = df.rollup(DAY_COL).count().withColumn("city", F.lit(None).cast("string"))
        parts.append(g.select(F.lit(name).alias("dataset"), DAY_COL, "city", F.col("count").alias("rows")))
    return union_all(parts)


def latest_landed_day(spark: SparkSession, source_dir: str) -> str:
    return read_raw(spark, source_dir, "landed_objects").agg(F.max(DAY_COL)).first()[0]


def daily_refresh(spark: SparkSession, source_dir: str, day: str | None = None,
                  at: datetime | None = None, root: str | None = None) -> DataFrame:
    """Run one day end to end: check arrivals (failing, with nothing written, when
    none landed), clean the four feeds, replace their day snapshots, publish the day
    and report raw, cleaned and published rows per dataset. ``day`` defaults to the
    latest landed day; rerunning a day into the same ``root`` changes nothing."""
    day = day or latest_landed_day(spark, source_dir)
    require_arrivals(spark, source_dir, day)
    at = run_clock(spark, at)
    root = root or work_dir(spark, "lakehouse")
    sink = TableSink(f"{root}/serving")
    raw_rows, cleaned_rows, snapshots = {}, {}, {}
    for name, (raw_name, clean) in DATASETS.items():
        raw = read_raw(spark, source_dir, raw_name).where(F.col(DAY_COL) == day)
        raw_rows[name] = raw.count()
        target = f"{root}/cleaned/{name}"
        cleaned_rows[name] = write_days(clean(raw, at).select(*CLEAN_TABLES[name].fieldNames()),
                                        target, days=[day], name=name, dealt=name in DEALT_BY_DAY)["rows"]
        snapshots[name] = read_days(spark, target, CLEAN_TABLES[name], day)
    publish(spark, snapshots, sink, f"{root}/serving/_rejected")
    report = []
    for name in DATASETS:
        published = sink.day_counts(spark, name).get(day, 0)
        report.append((name, raw_rows[name], cleaned_rows[name], published))
    return spark.createDataFrame(report, "dataset string, raw_rows bigint, cleaned_rows bigint, published_rows bigint")


def refresh_snapshots(spark: SparkSession, source_dir: str, root: str, at: datetime | None = None,
                      days: Iterable[str] | None = None, datasets: Sequence[str] = tuple(DATASETS), group: int = 30) -> dict:
    """Clean and write the day snapshots of ``datasets`` under ``root``, resumably.

    Days are written in groups of ``group`` and recorded in ``root/_progress`` after
    each, so a stop costs one group. A rerun after a stop skips finished days and rewrites every other day
    whole, so a day left half-written is replaced and no row is doubled. Returns
    the days written per dataset.
    """
    at = run_clock(spark, at)
    progress, chosen = f"{root}/_progress", None if days is None else set(days)
    done = _finished(spark, progress)
    written = {}
    for name in datasets:
        raw_name, clean = DATASETS[name]
        raw = read_raw(spark, source_dir, raw_name)
        all_days = sorted(r[0] for r in raw.select(DAY_COL).distinct().collect())
        wanted = all_days if chosen is None else sorted(chosen & set(all_days))
        pending = [d for d in wanted if (name, d) not in done]
        if not pending:
            continue
        for first in range(0, len(pending), group):
            days = pending[first:first + group]
            cleaned = clean(raw.where(F.col(DAY_COL).isin(days)), at)
            write_days(cleaned.select(*CLEAN_TABLES[name].fieldNames()), f"{root}/{name}", days=days, name=name, dealt=name in DEALT_BY_DAY)
            spark.createDataFrame([(name, d) for d in days], "dataset string, day string").write.mode("append").parquet(progress)
        written[name] = pending
    return written


def _finished(spark: SparkSession, progress: str) -> set[tuple[str, str]]:
    try:
        return {(r[0], r[1]) for r in spark.read.schema("dataset string, day string").parquet(progress).collect()}
    except Exception as e:  # no progress recorded yet
        if "PATH_NOT_FOUND" in str(e):
            return set()
        raise


def snapshot_day_counts(spark: SparkSession, root: str, datasets: Sequence[str] = tuple(DATASETS)) -> DataFrame:
    """Rows per dataset and day of the snapshot tables under ``root``."""
    parts = [read_days(spark, f"{root}/{name}", CLEAN_TABLES[name]).groupBy(DAY_COL).count()
             .select(F.lit(name).alias("dataset"), DAY_COL, F.col("count").alias("rows"))
             for name in datasets]
    return union_all(parts)
