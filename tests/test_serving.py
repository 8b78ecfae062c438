"""Serving: conforming, VARCHAR checks, rerunnable publishing and day refreshes."""


import pytest
from pyspark.sql import functions as F

from table_checks import AT, AT_SQL, assert_same_rows, data_dir
from feedlake.plans import serving, serving_sql
from feedlake.session import work_dir
from feedlake.sources.serving import TableSink, conform

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("tables", SETS)
@pytest.mark.parametrize("job,sql", [
    (serving.conform_serving_schema, serving_sql.CONFORM_SERVING_SCHEMA_SQL),
    (serving.serving_length_violations, serving_sql.SERVING_LENGTH_VIOLATIONS_SQL),
    (serving.dataset_row_counts, serving_sql.DATASET_ROW_COUNTS_SQL),
], ids=["conform_serving_schema", "serving_length_violations", "dataset_row_counts"])
def test_serving_job_matches_sql(spark, tables, job, sql):
    src = data_dir(tables)
    assert_same_rows(job(spark, src), sql.replace("{at}", AT_SQL), src)


def test_conform_rejects_unknown_columns(spark):
    df = spark.createDataFrame([("Aland", "x")], "country_name string, surprise string")
    with pytest.raises(ValueError, match="surprise"):
        conform(df, "countries")


def test_conform_fills_missing_and_orders(spark):
    df = spark.createDataFrame([("2026-03-01", "Aland", 5)], "ingestion_date string, country_name string, population int")
    out = conform(df, "countries")
    assert out.columns[:2] == ["country_name", "official_name"]
    row = out.first()
    assert row["flag_url"] is None and row["population"] == 5 and dict(out.dtypes)["population"] == "bigint"


def test_publish_is_rerunnable(spark):
    src = data_dir("sf0.01")
    root = work_dir(spark, "serving-test")
    first = serving.publish_serving(spark, src, serving_root=root)
    again = serving.publish_serving(spark, src, serving_root=root)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert_same_rows(again, serving_sql.PUBLISH_SERVING_SQL.replace("{at}", AT_SQL), src)


def test_publish_fails_on_partial_day(spark):
    src = data_dir("sf0.01")
    root = work_dir(spark, "serving-partial")
    cleaned = serving.cleaned_datasets(spark, src, AT)
    sink = TableSink(root)
    some = conform(cleaned["crypto"], "crypto").where(F.col("ingestion_date") == "2026-03-02").limit(3)
    sink.append(some, "crypto")
    with pytest.raises(RuntimeError, match="partial"):
        serving.publish(spark, {"crypto": cleaned["crypto"]}, sink)


def test_daily_refresh_rerun_and_counts(spark):
    src = data_dir("sf0.01")
    root = work_dir(spark, "refresh-test")
    a = {r["dataset"]: tuple(r) for r in serving.daily_refresh(spark, src, "2026-04-02", AT, root).collect()}
    b = {r["dataset"]: tuple(r) for r in serving.daily_refresh(spark, src, "2026-04-02", AT, root).collect()}
    assert a == b
    cleaned = serving.cleaned_datasets(spark, src, AT, days=["2026-04-02"])
    for name, df in cleaned.items():
        assert a[name][2] == df.count()
        assert a[name][3] <= a[name][2]


def test_daily_refresh_fails_without_arrivals(spark, tmp_path):
    src = data_dir("sf0.01")
    root = str(tmp_path / "lake")
    with pytest.raises(RuntimeError, match="no raw objects"):
        serving.daily_refresh(spark, src, "2026-03-24", AT, root)
    assert not (tmp_path / "lake").exists()


def test_resumable_refresh_skips_finished_days(spark):
    src = data_dir("odd")
    root = work_dir(spark, "resume-test")
    first = serving.refresh_snapshots(spark, src, root, AT, days=["2026-03-01", "2026-03-02"])
    assert all(v == ["2026-03-01", "2026-03-02"] for v in first.values() if v)
    second = serving.refresh_snapshots(spark, src, root, AT)
    assert all("2026-03-01" not in days for days in second.values())


def test_a_stop_costs_one_group_of_days(spark, monkeypatch):
    src, root = data_dir("odd"), work_dir(spark, "groups-test")
    days, write = [f"2026-03-{d:02d}" for d in range(1, 8)], serving.write_days

    def stopping(df, table, days, **more):
        if "2026-03-07" in days:
            raise RuntimeError("stopped")
        return write(df, table, days, **more)

    with monkeypatch.context() as patch:
        patch.setattr(serving, "write_days", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            serving.refresh_snapshots(spark, src, root, AT, days, ["crypto"], group=3)
    assert serving.refresh_snapshots(spark, src, root, AT, days, ["crypto"], group=3) == {"crypto": ["2026-03-07"]}
