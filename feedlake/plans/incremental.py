"""Keeping snapshots and serving tables up to date as rows land.

Rows may land days after the day they belong to. A refresh remembers how many rows of each day
landed on which date, finds the days that gained rows since, and redoes only these: their
snapshot and their rows in the serving table are replaced. Landings that were missed, for
example after a stop, are caught up together, each changed day once.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions import utc_date
from feedlake.operators.compare import compare_rows
from feedlake.operators.reshape import union_all
from feedlake.plans.common import log
from feedlake.plans.serving import DATASETS, DEALT_BY_DAY, cleaned_datasets
from feedlake.schemas import CLEAN_TABLES
from feedlake.session import run_clock, work_dir
from feedlake.sources.merge import stored_table
from feedlake.sources.serving import Sink, TableSink, conform, within_limits
from feedlake.sources.snapshots import DAY_COL, write_days
from feedlake.sources.tables import read_raw

#: When a raw row landed, per dataset.
LANDED_AT = {"weather": "fetched_at", "news": "fetched_at", "crypto": "landed_at", "countries": "fetched_at"}
LANDED_ON = "landed_on"
RUNS = "run_date string, dataset string, ingestion_date string, new_rows bigint, cleaned_rows bigint, served_rows bigint"
_PROCESSED = T.StructType([T.StructField(LANDED_ON, T.StringType()), T.StructField("rows", T.LongType()), T.StructField(DAY_COL, T.StringType())])


def refresh_dataset(name: str, raw: DataFrame, root: str, sink: Sink, at: datetime) -> list[tuple]:
    """Redo the days of one dataset that gained rows in ``raw``, which holds all rows landed so far.

    Returns, for each landing date and day that gained rows, the date, dataset and day, the rows
    gained, and the day's cleaned and served rows as of that date. What was processed is
    recorded last, so a stopped refresh does its days again.
    """
    spark, processed = raw.sparkSession, f"{root}/_processed/{name}"
    landed_on = F.coalesce(utc_date(F.col(LANDED_AT[name])).cast("string"), F.col(DAY_COL))
    landed = raw.groupBy(DAY_COL, landed_on.alias(LANDED_ON)).agg(F.count(F.lit(1)).alias("rows"))
    before = stored_table(spark, processed, _PROCESSED)
    before = spark.createDataFrame([], _PROCESSED) if before is None else before
    # One row for each day and landing date, however many rows landed.
    gains = {(r[0], r[1]): (r["rows"], r["rows"] - r["before"]) for r in landed.join(
        before.withColumnRenamed("rows", "before"), [DAY_COL, LANDED_ON], "left").fillna(0, ["before"]).collect()}
    changed = sorted({day for (day, _), (_, new) in gains.items() if new})
    if not changed:
        return []
    cleaned = DATASETS[name][1](raw.where(F.col(DAY_COL).isin(changed)), at, [LANDED_AT[name]]).withColumn(LANDED_ON, landed_on)
    snapshot = f"{root}/cleaned/{name}"
    schema = T.StructType([*CLEAN_TABLES[name].fields, T.StructField(LANDED_ON, T.StringType())])
    write_days(cleaned.select(*schema.fieldNames()), snapshot, changed, name=name, dealt=name in DEALT_BY_DAY)
    rows = spark.read.schema(schema).parquet(snapshot).where(F.col(DAY_COL).isin(changed))
    fits = within_limits(name)
    sink.replace_days(conform(rows.where(fits).select(*CLEAN_TABLES[name].fieldNames()), name), name, changed)
    kept = {(r[0], r[1]): (r[2], r[3]) for r in rows.groupBy(DAY_COL, LANDED_ON).agg(F.count(F.lit(1)), F.count_if(fits)).collect()}
    report = []
    for day in changed:
        in_snapshot = served = 0
        for date in sorted(date for other, date in gains if other == day):
            in_snapshot += kept.get((day, date), (0, 0))[0]
            served += kept.get((day, date), (0, 0))[1]
            if new := gains[day, date][1]:
                report.append((date, name, day, new, in_snapshot, served))
    write_days(spark.createDataFrame([(date, n, day) for (day, date), (n, _) in gains.items() if day in changed], _PROCESSED), processed, name="processed")
    log.info("%s: %d days redone", name, len(changed))
    return report


def incremental_refresh(spark: SparkSession, source_dir: str, root: str | None = None, until: str | None = None,
                        at: datetime | None = None, sink: Sink | None = None) -> DataFrame:
    """Bring snapshots and serving tables under ``root`` up to date with the raw rows landed so far.

    With ``until`` only rows landed by the end of that date count, as in a run on that evening.
    Returns a row for each landing date, dataset and day that gained rows since the last
    refresh; a repeated refresh returns none and writes nothing.
    """
    at, root = run_clock(spark, at), root or work_dir(spark, "incremental")
    report = []
    for name, (raw_name, _) in DATASETS.items():
        raw = read_raw(spark, source_dir, raw_name)
        if until is not None:
            raw = raw.where(utc_date(F.col(LANDED_AT[name])) <= F.to_date(F.lit(until)))
        report += refresh_dataset(name, raw, root, sink or TableSink(f"{root}/serving"), at)
    return spark.createDataFrame(report, RUNS)


def reconcile(expected: Mapping[str, DataFrame], serving: Mapping[str, DataFrame]) -> DataFrame:
    """Compare serving tables with the rows they should hold, per table and day.

    Both map table names to rows shaped by the serving table. ``missing_rows`` and
    ``surplus_rows`` count occurrences of equal rows, so a repeated load shows even where the
    numbers of rows agree. ``status`` is ``ok``, ``missing`` (nothing was loaded), ``partial``,
    ``duplicated`` or ``mixed``.
    """
    parts = [compare_rows(rows, serving[name], [DAY_COL]).select(F.lit(name).alias("table_name"), "*") for name, rows in expected.items()]
    missing, surplus = F.col("missing_rows") > 0, F.col("surplus_rows") > 0
    status = (F.when(~missing & ~surplus, "ok").when(F.col("actual_rows") == 0, "missing")
              .when(missing & ~surplus, "partial").when(surplus & ~missing, "duplicated").otherwise("mixed"))
    return union_all(parts).where("expected_rows > 0").select(
        "table_name", DAY_COL, "expected_rows", F.col("actual_rows").alias("serving_rows"), "missing_rows", "surplus_rows", status.alias("status"))


def serving_reconciliation(spark: SparkSession, source_dir: str, sink: Sink, at: datetime | None = None) -> DataFrame:
    """Compare the tables of ``sink`` with the loadable cleaned rows of the feeds, per table and day."""
    expected = {t: conform(rows, t).where(within_limits(t)) for t, rows in cleaned_datasets(spark, source_dir, at).items()}
    return reconcile(expected, {t: sink.read(spark, t) for t in expected})
