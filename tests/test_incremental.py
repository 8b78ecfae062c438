"""Late landings, feeds that land one at a time, and checks of what was loaded."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_checks import AT, data_dir
from feedlake.operators import sizing
from feedlake.operators.compare import compare_rows
from feedlake.plans import incremental, raw_zone, serving
from feedlake.schemas import CLEAN_TABLES
from feedlake.sources.landing import land_raw, read_landed, stored_objects
from feedlake.sources.serving import JdbcSink, TableSink, conform, within_limits
from feedlake.sources.tables import read_raw

OBJECT = "object_key string, source string, entity string, ingestion_date string, size_bytes long, landed_at timestamp, content_type string, payload string"


def rows(df):
    return Counter(map(str, map(tuple, df.collect())))


def files(path):
    return {str(p) for p in Path(path).rglob("part-*.parquet")}


def test_refreshes_after_each_landing_equal_a_single_one(spark, tmp_path):
    src, root = data_dir("odd"), str(tmp_path / "lake")
    runs = Counter()
    for until in ["2026-03-20", "2026-03-21", None]:
        before = files(f"{root}/cleaned/crypto")
        report = incremental.incremental_refresh(spark, src, root, until, AT).cache()
        runs += rows(report)
        if until == "2026-03-21":
            days = {r["ingestion_date"] for r in report.where("dataset = 'crypto'").collect()}
            assert 1 < len(days) < 5
            assert {f for f in before if not any(d in f for d in days)} <= files(f"{root}/cleaned/crypto")
    everything = files(root)
    assert incremental.incremental_refresh(spark, src, root, at=AT).count() == 0 and files(root) == everything
    assert runs == rows(incremental.incremental_refresh(spark, src, str(tmp_path / "once"), at=AT))
    for name, cleaned in serving.cleaned_datasets(spark, src, AT).items():
        fields = CLEAN_TABLES[name].fieldNames()
        assert rows(spark.read.schema(CLEAN_TABLES[name]).parquet(f"{root}/cleaned/{name}").select(fields)) == rows(cleaned.select(fields))
        want = conform(cleaned, name).where(within_limits(name))
        assert rows(TableSink(f"{root}/serving").read(spark, name)) == rows(want)


def test_serving_rows_of_one_day_are_sorted_and_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    # Equal temperatures, so that all rows together take little space.
    served = spark.range(20_000).select(F.lit("2026-03-01").alias("ingestion_date"), F.lit("x").alias("city"), F.lit(1.0).alias("temp_c"),
                                        F.expr("timestamp_ntz'2026-03-01 00:00:00' + make_dt_interval(0, id)").alias("forecast_hour"))
    sink = TableSink(str(tmp_path))
    sink.replace_days(conform(served, "weather"), "weather", ["2026-03-01"])
    assert sink.read(spark, "weather").distinct().count() == 20_000
    assert max(pq.read_metadata(f).num_rows for f in files(tmp_path)) < 2500


def test_report_counts_each_landing_date(spark, tmp_path):
    src = data_dir("sf0.01")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in incremental.incremental_refresh(spark, src, str(tmp_path), at=AT).where("dataset = 'crypto'").collect()}
    raw = read_raw(spark, src, "coin_quotes").select("ingestion_date", "landed_at", (F.col("id").isNotNull() & (F.col("current_price") > 0)).alias("kept")).collect()
    want = {}
    for date, day in {(r["landed_at"].date().isoformat(), r["ingestion_date"]) for r in raw}:
        landed = [r for r in raw if r["ingestion_date"] == day and r["landed_at"].date().isoformat() <= date]
        kept = sum(bool(r["kept"]) for r in landed)
        want[date, "crypto", day] = sum(r["landed_at"].date().isoformat() == date for r in landed), kept, kept
    assert got == want


def test_a_stopped_refresh_does_its_days_again(spark, tmp_path, monkeypatch):
    src, root = data_dir("odd"), str(tmp_path)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(TableSink, "replace_days", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.incremental_refresh(spark, src, root, at=AT)
    incremental.incremental_refresh(spark, src, root, at=AT)
    assert {r["status"] for r in incremental.serving_reconciliation(spark, src, TableSink(f"{root}/serving"), AT).collect()} == {"ok"}


def test_days_are_replaced_in_a_database_by_its_own_deletes():
    said, sink = [], JdbcSink("jdbc:none", execute=lambda sql: said.append(sql))
    sink.append = lambda df, table: said.append((df, table))
    sink.replace_days("rows", "news", ["2026-03-01", "it's"])
    assert said == ["DELETE FROM news WHERE ingestion_date IN ('2026-03-01', 'it''s')", ("rows", "news")]
    with pytest.raises(ValueError):
        JdbcSink("jdbc:none").replace_days("rows", "news", [])


def test_load_faults_are_told_apart(spark):
    day = "day string, a string, b double"
    want = [("ok", "x", None), ("ok", "x", None), ("ok", None, 1.0), ("missing", "x", 1.0), ("partial", "x", 1.0), ("partial", "x", 1.0),
            ("duplicated", "x", 1.0), ("mixed", "x", None), ("swapped", None, 1.0)]
    have = [("ok", None, 1.0), ("ok", "x", None), ("ok", "x", None), ("partial", "x", 1.0), ("duplicated", "x", 1.0), ("duplicated", "x", 1.0),
            ("mixed", "y", None), ("swapped", "1.0", None), ("unexpected", "x", 1.0)]
    expected, actual = (spark.createDataFrame(r, day).withColumnRenamed("day", "ingestion_date") for r in (want, have))
    got = {r["ingestion_date"]: tuple(r)[2:] for r in incremental.reconcile({"t": expected}, {"t": actual}).collect()}
    assert got == {"ok": (3, 3, 0, 0, "ok"), "missing": (1, 0, 1, 0, "missing"), "partial": (2, 1, 1, 0, "partial"), "duplicated": (1, 2, 0, 1, "duplicated"),
                   "mixed": (1, 1, 1, 1, "mixed"), "swapped": (1, 1, 1, 1, "mixed")}
    assert compare_rows(expected.limit(0), actual.limit(0), ["ingestion_date"]).count() == 0


def test_feeds_that_land_one_at_a_time_keep_each_other(spark, tmp_path):
    def land(*landed):
        made = [(f"raw-data/{s}/{e}/{d}/part-0.json", s, e, d, len(p), None, None, p) for s, e, d, p in landed]
        land_raw(spark.createDataFrame(made, OBJECT), str(tmp_path))

    land(("Weathers", "weather_Köln a", "2026-03-01", "{}"), ("Weathers", "weather_b", "2026-03-01", ""), ("Weathers", "weather_b", "2026-03-02", "{}"))
    land(("Crypto", "crypto", "2026-03-01", "[]"))
    land(("News", "news", "2026-03-01", "{\n}"))
    land(("Weathers", "weather_Köln a", "2026-03-01", "{ }"))
    got = {(r["source"], r["entity"], r["ingestion_date"], r["payload"]) for r in read_landed(spark, str(tmp_path)).collect()}
    assert got == {("Weathers", "weather_Köln a", "2026-03-01", "{ }"), ("Weathers", "weather_b", "2026-03-02", "{}"),
                   ("Crypto", "crypto", "2026-03-01", "[]"), ("News", "news", "2026-03-01", "{\n}")}


def test_a_folder_is_audited_by_its_listing(spark, tmp_path):
    for entity, name, text in [("weather_New Halden", "part-a+b.json", "{}"), ("weather_New Halden", "part-2.json", ""), ("crypto", "part-é.json", "[1]")]:
        folder = tmp_path / "raw-data" / "Any" / entity / "2026-03-05"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    listed = stored_objects(spark, str(tmp_path / "raw-data"))
    assert {tuple(r) for r in listed.collect()} == {
        ("raw-data/Any/weather_New Halden/2026-03-05/part-a+b.json", 2), ("raw-data/Any/weather_New Halden/2026-03-05/part-2.json", 0),
        ("raw-data/Any/crypto/2026-03-05/part-é.json", 3)}
    src = data_dir("sf0.01")
    audit = raw_zone.audit_raw_arrivals(spark, src, "2026-03-05", "2026-03-05", listed)
    assert {(r["entity"], r["arrived"]) for r in audit.where("arrived > 0").collect()} == {("weather_New Halden", 2), ("crypto", 1)}
    with pytest.raises(RuntimeError, match="2026-03-06"):
        raw_zone.audit_raw_arrivals(spark, src, "2026-03-06", "2026-03-06", listed)
