"""Results do not depend on the session time zone: wall-clock arithmetic must not
pass through it, even across its daylight-saving changes."""

import pytest

from table_checks import AT_SQL, assert_same_rows, data_dir
from feedlake.plans import crypto, crypto_sql, weather, weather_sql


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", [
    (weather.precipitation_rolling_24h, weather_sql.PRECIPITATION_ROLLING_24H_SQL),
    (weather.warm_spells, weather_sql.WARM_SPELLS_SQL),
    (weather.weather_daily_summary, weather_sql.WEATHER_DAILY_SUMMARY_SQL),
    (crypto.coin_hourly_asof, crypto_sql.COIN_HOURLY_ASOF_SQL),
    (crypto.stale_quotes, crypto_sql.STALE_QUOTES_SQL),
], ids=["rolling", "warm_spells", "daily_summary", "hourly_asof", "stale_quotes"])
def test_same_rows_in_another_session_zone(spark, new_york, job, sql):
    src = data_dir("sf0.01")
    assert_same_rows(job(spark, src), sql.replace("{at}", AT_SQL), src)


def test_wall_clock_rules_in_another_session_zone(spark, new_york):
    from test_weather import _zone_truth

    src = data_dir("sf0.01")
    utc = {(r[0], r[1]): r[2] for r in weather.forecast_hour_utc(spark, src).collect()}
    kinds, instants = _zone_truth(list(utc))
    from datetime import timezone
    assert all(v.replace(tzinfo=timezone.utc) == instants[k] for k, v in utc.items())
    flagged = {(r["timezone"], r["forecast_hour"]): r["kind"] for r in weather.dst_wall_clock_check(spark, src).collect()}
    assert flagged == kinds
