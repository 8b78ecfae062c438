"""Column profiles, the country overview, the coin index and risk, against brute force and examples worked by hand."""

import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from table_checks import AT, data_dir
from feedlake.plans import countries, news, overview, profile, serving, weather
from feedlake.plans.coin_index import coin_risk, market_index
from feedlake.plans.pickup import source_pickup
from feedlake.sources.tables import read_raw


def test_profiles_equal_counting_every_value(spark):
    src = data_dir("odd")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in profile.profile_cleaned_columns(spark, src).collect()}
    cells = defaultdict(list)
    for name, rows in serving.cleaned_datasets(spark, src, AT).items():
        for r in rows.collect():
            for column, value in r.asDict().items():
                if column not in ("ingestion_date", "ingested_at"):
                    cells[name, r["ingestion_date"], column].append(value)
    assert got.keys() == cells.keys()
    for key, values in cells.items():
        known = [v for v in values if v is not None]
        numbers = [float(v) for v in known if isinstance(v, (int, float)) and not isinstance(v, bool) and not math.isnan(v)]
        texts = [len(v) for v in known if isinstance(v, str)]
        rows, nulls, distinct, least, most, longest = got[key]
        assert (rows, nulls, least, most, longest) == (len(values), len(values) - len(known), min(numbers, default=None),
                                                       max(numbers, default=None), max(texts, default=None)), key
        assert abs(distinct - len(set(known))) <= max(1, 0.05 * len(set(known))), key


def test_profiles_of_days_merge_into_that_of_all(spark):
    rows = serving.cleaned_datasets(spark, data_dir("odd"), AT)["crypto"]
    merged = profile.estimated(profile.merge_profiles(profile.profile_columns(rows)))
    whole = profile.estimated(profile.profile_columns(rows.withColumn("ingestion_date", F.lit("all")))).select(merged.columns)
    one, two = ({r["column_name"]: r.asDict() for r in df.collect()} for df in (merged, whole))
    assert one.keys() == two.keys()
    for name, figures in one.items():
        assert figures.pop("distinct_estimate") == pytest.approx(two[name].pop("distinct_estimate"), rel=0.03)
        assert figures == two[name]


def test_overview_equals_looking_up_every_country_and_day(spark):
    src = data_dir("odd")
    key = lambda name: name.strip().lower()
    facts, hours, named = defaultdict(list), defaultdict(list), defaultdict(int)
    for r in countries.cleaned_countries(spark, src, AT, ["fetched_at"]).collect():
        facts[key(r["country_name"])].append(((r["ingestion_date"], r["fetched_at"], r["population"]), r["region"]))
    place = {r["city"]: key(r["country"]) for r in read_raw(spark, src, "locations").collect() if r["country"]}
    for r in weather.latest_forecast(weather.cleaned_hours(spark, src, AT)).collect():
        hours[place.get(r["city"]), r["forecast_hour"].date().isoformat()].append((r["temp_c"], r["city"]))
    for r in news.articles(read_raw(spark, src, "news_responses")).where(news.keep_article()).select("country", "ingestion_date").collect():
        for name in {key(n) for n in r["country"] or [] if n}:
            named[name, r["ingestion_date"]] += 1
    got = overview.country_daily_overview(spark, src).collect()
    assert len(got) == 60 * len(facts) and sum(r["articles"] for r in got) > 100 and any(r["cities"] for r in got)
    for r in got:
        day, name = r["day"], r["country"]
        best = max((order for order, _ in facts[name] if order[0] <= day), default=None)
        region = min((region for order, region in facts[name] if order == best), default=None)
        temps = hours[name, day]
        assert tuple(r)[2:] == (region, best and best[2], len({c for _, c in temps}), min(temps, default=[None])[0],
                                max(temps, default=[None])[0], named[name, day]), (day, name)


@pytest.fixture(scope="module")
def closes(spark):
    """Made-up closes: ``a`` doubles and halves, ``b`` misses a day, ``c`` enters late."""
    rows = [("a", "2026-03-01", 1.0), ("a", "2026-03-02", 2.0), ("a", "2026-03-04", 1.0), ("b", "2026-03-01", 4.0), ("b", "2026-03-04", 2.0),
            ("c", "2026-03-02", 5.0), ("c", "2026-03-04", 10.0)]
    return spark.createDataFrame(rows, "coin_id string, ingestion_date string, close float")


def test_index_is_rebalanced_across_a_gap_and_an_entering_coin(spark, closes):
    listed = [("2026-03-01", "a", 30), ("2026-03-01", "b", 10), ("2026-03-02", "a", 30), ("2026-03-02", "c", 10), ("2026-03-02", "none", 5), ("2026-03-04", "d", 1)]
    index = market_index(spark.createDataFrame(listed, "ingestion_date string, coin_id string, market_cap long"), closes)
    # Only a has both prices on the second day; then a halves with weight 30 and c doubles with weight 10.
    assert [tuple(r) for r in index.orderBy("ingestion_date").collect()] == [
        ("2026-03-01", 100.0, None, None, None), ("2026-03-02", 200.0, 2.0, 1, 2), ("2026-03-04", 175.0, 0.875, 2, 1)]


def test_risk_equals_comparing_all_pairs_of_days(spark):
    days = [f"2026-03-{d:02d}" for d in range(1, 21)]
    growth = [None] + [1 + (i * 7 % 5 - 2) / 50 for i in range(1, 20)]
    series = {"steady": {d: 1.0 + i for i, d in enumerate(days[:3])}, "one": {days[4]: 3.0}, "twin peaks": dict(zip(days, [2.0, 4.0, 2.0, 4.0, 2.0])),
              "gap": {d: 10 + (i * 5 % 7) for i, d in enumerate(days) if i != 6}}
    rows = [(c, d, float(p)) for c, own in series.items() for d, p in own.items()] + [("gap", days[6], 0.0), ("gone", days[0], float("nan"))]
    index = spark.createDataFrame([(d, 0.0, g) for d, g in zip(days, growth)], "ingestion_date string, index_level double, growth double")
    got = {r["coin_id"]: tuple(r)[1:] for r in coin_risk(spark.createDataFrame(rows, "coin_id string, ingestion_date string, close double"), index).collect()}
    assert got.keys() == series.keys()
    for coin, own in series.items():
        at = sorted(own)
        ret = {d: math.log(own[d] / own[p]) for p, d in zip(days, days[1:]) if p in own and d in own}
        left, trough, _, peak = min((own[t] / own[p], t, [-ord(c) for c in p], p) for p in at for t in at if p <= t)
        both = [(math.log(g), ret[d]) for d, g in zip(days, growth) if g and d in ret]
        want = (len(own), own[at[-1]] / own[at[0]] - 1, statistics.stdev(ret.values()) if len(ret) > 1 else None, 1 - left, peak, trough,
                statistics.linear_regression(*zip(*both)).slope if len(both) >= 10 else None)
        assert [pytest.approx(w) if isinstance(w, float) else w for w in want] == list(got[coin]), coin


def test_followers_join_a_story_after_its_leader(spark):
    """Made-up stories: ``b`` and ``c`` tie to lead the third, and one has a single known source."""
    at = lambda minute: f"2026-03-01 10:{minute:02d}:00"
    rows = [("1", 1, "a", at(0)), ("2", 1, "b", at(10)), ("3", 1, "b", at(5)), ("4", 2, "a", at(1)), ("5", 2, "b", at(2)), ("6", 2, "a", at(9)),
            ("7", 3, "c", at(3)), ("8", 3, "b", at(3)), ("9", 4, "a", at(0)), ("10", 4, None, at(1)), ("11", 4, "d", None)]
    made = spark.createDataFrame(rows, "article_id string, cluster_id int, source string, published_at string").withColumn(
        "published_at", F.col("published_at").cast("timestamp"))
    got = source_pickup(made.drop("cluster_id"), made.select("article_id", "cluster_id"))
    assert {tuple(r) for r in got.collect()} == {("a", "b", 2, 3.0), ("b", "c", 1, 0.0)}
