"""Merging into stored tables: any order of batches gives what a single pass gives."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from table_checks import AT, data_dir
from feedlake.plans import countries, crypto, news, weather
from feedlake.sources.merge import merge_latest

CUTS = ["2026-03-12", "2026-03-31", "2026-04-16"]
FETCH = ["fetched_at"]
MERGES = {
    "forecasts": (lambda s, d: weather.cleaned_hours(s, d, AT), weather.merge_forecasts),
    "coins": (lambda s, d: crypto.cleaned_quotes(s, d, AT, FETCH), crypto.merge_coins),
    "articles": (lambda s, d: news.cleaned_articles(s, d, AT, [*FETCH, "response_id", "position"]), news.merge_articles),
    "coin names": (lambda s, d: crypto.cleaned_quotes(s, d, AT, FETCH), crypto.merge_coin_names),
    "countries": (lambda s, d: countries.cleaned_countries(s, d, AT, FETCH), countries.merge_countries),
}


def files(path):
    return {str(p) for p in Path(path).rglob("part-*.parquet") if "_merging" not in str(p)}


@pytest.mark.parametrize("name", MERGES)
def test_batches_in_any_order_equal_one_pass(spark, tmp_path, name):
    read, merge = MERGES[name]
    rows = read(spark, data_dir("odd")).cache()
    day = F.col("ingestion_date")
    bounds = [None, *CUTS, None]
    batches = [rows.where((day >= (a or "")) & (day < (b or "9"))) for a, b in zip(bounds, bounds[1:])]
    # A day that arrives in two parts, and a batch that comes again.
    batches = [batches[2], batches[0].where(F.hash(*FETCH) % 2 == 0), batches[3], batches[0].where(F.hash(*FETCH) % 2 != 0), batches[2], batches[1]]
    for batch in batches:
        merged = merge(batch, str(tmp_path / "batches"))
    once = merge(rows, str(tmp_path / "once"))
    got, want = (sorted(map(str, map(tuple, df.select(*once.columns).collect()))) for df in (merged, once))
    assert got == want and len(want) > 20


def test_only_touched_partitions_are_rewritten_and_a_stopped_merge_is_finished(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "key string, at int, value string"
    put = lambda *rows: {tuple(r)[:3] for r in merge_latest(spark.createDataFrame(rows, schema), path, ["key"], ["at"], F.substring("key", 1, 1)).collect()}
    put(("a1", 1, "x"), ("a2", 1, "x"), ("b1", 5, "x"))
    before = files(path)
    assert put(("b1", 4, "late"), ("b2", 1, "new")) == {("a1", 1, "x"), ("a2", 1, "x"), ("b1", 5, "x"), ("b2", 1, "new")}
    assert {f for f in before if "part=a" in f} <= files(path) and not {f for f in before if "part=b" in f} & files(path)
    # The run stopped after the old partition was taken away and before the new one was in place.
    spark.createDataFrame([("b1", 5, "x", "b"), ("b2", 1, "new", "b")], f"{schema}, part string").write.mode("overwrite").parquet(f"{path}/_merging")
    for f in files(path):
        if "part=b" in f:
            Path(f).unlink()
    assert put(("a1", 2, "y")) == {("a1", 2, "y"), ("a2", 1, "x"), ("b1", 5, "x"), ("b2", 1, "new")}
