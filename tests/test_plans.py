"""Physical plans: the cleaning pipelines stay narrow and JVM-side, filters and
column pruning reach the scans, and day reads prune partitions."""

import pytest

from table_checks import AT, data_dir
from feedlake.plans import countries, crypto, news, weather
from feedlake.sources.tables import read_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build,table", [
    (lambda raw: weather.clean_weather(raw, AT), "forecast_docs"),
    (lambda raw: news.clean_news(raw, AT), "news_responses"),
    (lambda raw: crypto.clean_crypto(raw, AT), "coin_quotes"),
    (lambda raw: countries.clean_countries(raw, AT), "country_records"),
], ids=["weather", "news", "crypto", "countries"])
def test_cleaning_is_one_scan_without_keyed_shuffle_or_python(spark, build, table):
    plan = _plan(build(read_raw(spark, data_dir("sf0.01"), table)))
    assert plan.count("FileScan parquet") == 1
    for op in ("hashpartitioning", "SortMergeJoin", "HashAggregate", "BatchEvalPython", "ArrowEvalPython"):
        assert op not in plan, op


def test_coin_cleaning_pushes_null_id_filter_to_scan(spark):
    plan = _plan(crypto.clean_crypto(read_raw(spark, data_dir("sf0.01"), "coin_quotes"), AT))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "IsNotNull(id)" in pushed and "IsNotNull(current_price)" in pushed


def test_country_cleaning_prunes_unused_columns(spark):
    plan = _plan(countries.clean_countries(read_raw(spark, data_dir("sf0.01"), "country_records"), AT))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    for unused in ("currencies", "languages", "flags", "capital"):
        assert unused not in scan


def test_weather_scan_reads_only_needed_nested_fields(spark):
    plan = _plan(weather.clean_weather(read_raw(spark, data_dir("sf0.01"), "forecast_docs"), AT))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "generationtime_ms" not in scan and "utc_offset_seconds" not in scan


def test_latest_forecast_combines_before_shuffle(spark):
    plan = _plan(weather.latest_forecast(weather.cleaned_hours(spark, data_dir("sf0.01"), AT)))
    assert "partial_max" in plan
