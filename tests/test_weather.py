"""Weather jobs compared with their reference SQL on the sf0.01 and odd tables."""

import pytest
from pyspark.sql import functions as F

from table_checks import AT, AT_SQL, assert_same_rows, data_dir
from feedlake.plans import weather, weather_sql
from feedlake.sources.tables import read_raw

SETS = ["sf0.01", "odd"]

CASES = [
    (weather.weather_latest_forecast, weather_sql.WEATHER_LATEST_FORECAST_SQL),
    (weather.weather_daily_summary, weather_sql.WEATHER_DAILY_SUMMARY_SQL),
    (weather.precipitation_rolling_24h, weather_sql.PRECIPITATION_ROLLING_24H_SQL),
    (weather.warm_spells, weather_sql.WARM_SPELLS_SQL),
    (weather.temperature_anomalies, weather_sql.TEMPERATURE_ANOMALIES_SQL),
    (weather.weather_code_mix, weather_sql.WEATHER_CODE_MIX_SQL),
    (weather.weather_quality_report, weather_sql.WEATHER_QUALITY_REPORT_SQL),
    (weather.weather_quarantine, weather_sql.WEATHER_QUARANTINE_SQL),
    (weather.forecast_revision_drift, weather_sql.FORECAST_REVISION_DRIFT_SQL),
    (weather.doc_location_match, weather_sql.DOC_LOCATION_MATCH_SQL),
    (weather.nearest_location, weather_sql.NEAREST_LOCATION_SQL),
    (weather.weather_by_region, weather_sql.WEATHER_BY_REGION_SQL),
]


@pytest.mark.parametrize("tables", SETS)
def test_clean_weather(spark, tables):
    src = data_dir(tables)
    out = weather.clean_weather_job(spark, src, at=AT)
    assert_same_rows(out, weather_sql.CLEAN_WEATHER_SQL.replace("{at}", AT_SQL), src)


@pytest.mark.parametrize("tables", SETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_weather_job_matches_sql(spark, tables, job, sql):
    src = data_dir(tables)
    assert_same_rows(job(spark, src), sql.replace("{at}", AT_SQL), src)


def _zone_truth(rows):
    """Gap/overlap kinds and UTC instants from Python's zoneinfo: with fold=0 a
    skipped time uses the offset before the change (so it lands one gap later) and a
    repeated time takes its first occurrence."""
    from datetime import timezone
    from zoneinfo import ZoneInfo

    kinds, instants = {}, {}
    for tz, wall in rows:
        z = ZoneInfo(tz)
        first = wall.replace(tzinfo=z, fold=0)
        second = wall.replace(tzinfo=z, fold=1)
        if first.astimezone(timezone.utc).astimezone(z).replace(tzinfo=None) != wall:
            kinds[(tz, wall)] = "gap"
        elif first.utcoffset() != second.utcoffset():
            kinds[(tz, wall)] = "overlap"
        instants[(tz, wall)] = first.astimezone(timezone.utc)
    return kinds, instants


@pytest.mark.parametrize("tables", SETS)
def test_wall_clock_rules_against_zoneinfo(spark, tables):
    src = data_dir(tables)
    utc = {(r[0], r[1]): r[2] for r in weather.forecast_hour_utc(spark, src).collect()}
    kinds, instants = _zone_truth(list(utc))
    from datetime import timezone
    for key, got in utc.items():
        assert got.replace(tzinfo=timezone.utc) == instants[key], key
    flagged = {(r["timezone"], r["forecast_hour"]): r["kind"] for r in weather.dst_wall_clock_check(spark, src).collect()}
    assert flagged == kinds


def test_wall_clock_rules_on_made_up_hours(spark):
    from datetime import datetime
    rows = [("Europe/Berlin", datetime(2026, 3, 29, 2, 30)), ("Europe/Berlin", datetime(2026, 10, 25, 2, 30)),
            ("Australia/Sydney", datetime(2026, 4, 5, 2, 30)), ("America/Santiago", datetime(2026, 9, 6, 0, 0)),
            ("Etc/GMT-3", datetime(2026, 3, 29, 2, 30)), ("Europe/London", datetime(2026, 3, 29, 1, 0))]
    df = spark.createDataFrame(rows, "timezone string, forecast_hour timestamp_ntz")
    from pyspark.sql import functions as F
    from feedlake.functions import wall_clock_kind, wall_clock_to_utc
    out = df.select("timezone", "forecast_hour", wall_clock_kind(F.col("forecast_hour"), F.col("timezone")).alias("k"),
                    wall_clock_to_utc(F.col("forecast_hour"), F.col("timezone")).alias("u")).collect()
    kinds, instants = _zone_truth(rows)
    from datetime import timezone
    for r in out:
        assert r["k"] == kinds.get((r["timezone"], r["forecast_hour"]))
        assert r["u"].replace(tzinfo=timezone.utc) == instants[(r["timezone"], r["forecast_hour"])]


def test_clock_changes_are_looked_up_once_for_each_hour_of_a_zone(spark):
    plan = weather.dst_wall_clock_check(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    tests = [i for i, line in enumerate(plan) if "convert_timezone" in line]
    # What is tested has been grouped, and is not every forecast.
    assert tests and "Aggregate" in plan[tests[-1] + 1]


def test_days_are_written_by_tasks_of_few_documents(spark, monkeypatch):
    monkeypatch.setattr(weather, "DOCS_PER_TASK", 5)
    docs = read_raw(spark, data_dir("sf0.01"), "forecast_docs")
    dealt = weather.clean_weather_by_day(docs, AT, ["fetch_id"]).groupBy(F.spark_partition_id()).agg(F.countDistinct("fetch_id").alias("n"))
    assert docs.count() > 200 and dealt.agg(F.max("n")).first()[0] <= 25
