"""News jobs compared with their reference SQL on the sf0.01 and odd tables."""

import pytest

from table_checks import AT, AT_SQL, assert_same_rows, data_dir, duck
from feedlake.plans import news, news_sql

SETS = ["sf0.01", "odd"]

CASES = [
    (news.news_quarantine, news_sql.NEWS_QUARANTINE_SQL),
    (news.news_source_daily, news_sql.NEWS_SOURCE_DAILY_SQL),
    (news.news_keyword_daily, news_sql.NEWS_KEYWORD_DAILY_SQL),
    (news.news_keyword_trending, news_sql.NEWS_KEYWORD_TRENDING_SQL),
    (news.news_category_country_matrix, news_sql.NEWS_CATEGORY_COUNTRY_MATRIX_SQL),
    (news.news_publish_lag, news_sql.NEWS_PUBLISH_LAG_SQL),
    (news.news_latest_articles, news_sql.NEWS_LATEST_ARTICLES_SQL),
    (news.news_by_region, news_sql.NEWS_BY_REGION_SQL),
]


@pytest.mark.parametrize("tables", SETS)
def test_clean_news(spark, tables):
    src = data_dir(tables)
    out = news.clean_news_job(spark, src, at=AT)
    assert_same_rows(out, news_sql.CLEAN_NEWS_SQL.replace("{at}", AT_SQL), src)


@pytest.mark.parametrize("tables", SETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_news_job_matches_sql(spark, tables, job, sql):
    src = data_dir(tables)
    assert_same_rows(job(spark, src), sql.replace("{at}", AT_SQL), src)


@pytest.mark.parametrize("tables", SETS)
def test_approx_distinct_within_five_percent(spark, tables):
    src = data_dir(tables)
    got = {(r["source"], r["ingestion_date"]): (r["articles"], r["distinct_estimate"])
           for r in news.approx_distinct_articles(spark, src).collect()}
    exact = duck(src).execute(news_sql.APPROX_DISTINCT_ARTICLES_EXACT_SQL.replace("{at}", AT_SQL)).fetchall()
    assert len(got) == len(exact)
    for source, day, n, distinct in exact:
        articles, estimate = got[(source, day)]
        assert articles == n
        assert abs(estimate - distinct) <= 0.05 * distinct
