"""Histories whose column types changed, and articles that are taken back."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import types as T

from feedlake.plans.withdrawals import withdraw_articles, withdrawn_articles
from feedlake.schemas import CLEAN_NEWS, NEWS_RESPONSES
from feedlake.sources.serving import TableSink, conform
from feedlake.sources.snapshots import write_days


def test_articles_flagged_later_are_taken_back(spark, tmp_path):
    """The responses are made up for the test."""
    def response(i, hour, *elements):
        results = [{"article_id": a, "duplicate": flag} for a, flag in elements]
        return {"response_id": i, "ingestion_date": "2026-03-01", "fetched_at": datetime(2026, 3, 1, hour), "status": "success", "results": results}

    seen = [response(1, 1, ("late", False), ("cleared", True), ("tie", False), (None, True)), response(2, 2, ("late", True), ("cleared", None), ("tie", True), ("tie", False)),
            response(3, 2, ("other", True))]
    withdrawn = withdrawn_articles(spark.createDataFrame(seen, NEWS_RESPONSES)).cache()
    assert {r[0] for r in withdrawn.collect()} == {"late", "other"}
    kept = [("2026-03-01", "late"), ("2026-03-01", "late"), ("2026-03-01", "Late"), ("2026-03-02", "cleared"), ("2026-03-03", "late"), ("2026-03-02", None)]
    rows = spark.createDataFrame([{"ingestion_date": d, "article_id": a} for d, a in kept], CLEAN_NEWS)
    snapshot, sink = str(tmp_path / "news"), TableSink(str(tmp_path / "serving"))
    write_days(rows, snapshot)
    sink.append(conform(rows, "news"), "news")
    untouched = set(Path(tmp_path).rglob("ingestion_date=2026-03-02/part-*.parquet"))
    first, second = ({tuple(r) for r in withdraw_articles(spark, withdrawn, snapshot, sink).collect()} for _ in range(2))
    assert first == {("2026-03-01", 3, 2, 1, 1), ("2026-03-02", 2, 0, 2, 0), ("2026-03-03", 1, 1, 0, 1)}
    assert second == {("2026-03-01", 1, 0, 1, 0), ("2026-03-02", 2, 0, 2, 0)}
    assert {r["article_id"] for r in sink.read(spark, "news").collect()} == {"Late", "cleared", None}
    assert untouched == set(Path(tmp_path).rglob("ingestion_date=2026-03-02/part-*.parquet"))
