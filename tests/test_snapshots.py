"""Day snapshots and the raw zone: replacing days, clearing days, schema growth and
byte-for-byte landing, on small frames built here."""

from pyspark.sql import functions as F

from feedlake.session import work_dir
from feedlake.sources.landing import LANDED_SCHEMA, land_raw, read_landed
from feedlake.sources.snapshots import read_days, read_history, write_days

SCHEMA = "k string, v double, ingestion_date string"


def _counts(spark, table):
    return {r[0]: r[1] for r in read_days(spark, table, _schema(spark)).groupBy("ingestion_date").count().collect()}


def _schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


def test_write_days_replaces_only_given_days(spark):
    table = work_dir(spark, "snap-test")
    rows = [("a", 1.0, "2026-03-01"), ("b", 2.0, "2026-03-01"), ("c", None, "2026-03-02"), ("c", None, "2026-03-02")]
    df = spark.createDataFrame(rows, SCHEMA)
    report = write_days(df, table)
    assert report == {"rows": 4, "days": ["2026-03-01", "2026-03-02"]}
    write_days(df, table)
    assert _counts(spark, table) == {"2026-03-01": 2, "2026-03-02": 2}
    write_days(df.where(F.col("k") == "a"), table, days=["2026-03-01"])
    assert _counts(spark, table) == {"2026-03-01": 1, "2026-03-02": 2}
    write_days(df.where(F.lit(False)), table, days=["2026-03-02"])
    assert _counts(spark, table) == {"2026-03-01": 1}


def test_read_day_prunes_other_days(spark):
    table = work_dir(spark, "snap-prune")
    write_days(spark.createDataFrame([("a", 1.0, "2026-03-01"), ("b", 2.0, "2026-03-02")], SCHEMA), table)
    df = read_days(spark, table, _schema(spark), "2026-03-02")
    assert [tuple(r) for r in df.collect()] == [("b", 2.0, "2026-03-02")]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2026-03-02" in plan


def test_history_reads_added_columns_as_null(spark):
    table = work_dir(spark, "snap-merge")
    write_days(spark.createDataFrame([("a", "2026-03-01")], "k string, ingestion_date string"), table)
    write_days(spark.createDataFrame([("b", 7, "2026-04-01")], "k string, extra int, ingestion_date string"), table)
    got = sorted(tuple(r) for r in read_history(spark, table).select("k", "extra", "ingestion_date").collect())
    assert got == [("a", None, "2026-03-01"), ("b", 7, "2026-04-01")]


def _objects(spark, rows):
    return spark.createDataFrame(
        [(k, k.split("/")[1], k.split("/")[2], d, len(p.encode()), None, "application/json", p) for k, d, p in rows],
        "object_key string, source string, entity string, ingestion_date string, size_bytes long, "
        "landed_at timestamp, content_type string, payload string")


def test_land_raw_keeps_payloads_and_replaces_days(spark):
    root = work_dir(spark, "raw-zone-test")
    rows = [
        ("raw-data/Weathers/weather_New York/2026-03-01/part-1.json", "2026-03-01", '{"a": "naïve\\n"}'),
        ("raw-data/Weathers/weather_Ærø Hå/2026-03-01/part-2.json", "2026-03-01", ""),
        ("raw-data/News/news/2026-03-01/part-3.json", "2026-03-01", "null"),
        ("raw-data/News/news/2026-03-02/part-4.json", "2026-03-02", "[1,\n2]"),
    ]
    land_raw(_objects(spark, rows), root)
    land_raw(_objects(spark, rows), root)
    back = {r["object_key"]: (r["entity"], r["payload"]) for r in read_landed(spark, root).collect()}
    assert back == {k: (k.split("/")[2], p) for k, _, p in rows}
    land_raw(_objects(spark, rows[:1]), root)
    keys = sorted(r[0] for r in read_landed(spark, root).select("object_key").collect())
    assert keys == sorted([rows[0][0], rows[2][0], rows[3][0]])


def test_land_raw_keeps_entities_with_special_characters(spark, tmp_path):
    """Made-up entity names that file systems and Spark escape in folder names."""
    names = ["weather_L'Aquila", "weather_A:B", "weather_50%", "weather_a=b", "weather_Rome"]
    rows = [(f"raw-data/Weathers/{n}/2026-04-01/part-0.json", 2, None, "application/json", "{}", "2026-04-01", "Weathers", n)
            for n in names]
    root = str(tmp_path)
    for _ in range(2):
        land_raw(spark.createDataFrame(rows, LANDED_SCHEMA), root)
        assert sorted(r["entity"] for r in read_landed(spark, root).collect()) == sorted(names)
