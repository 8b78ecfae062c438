"""Reference SQL (DuckDB dialect) for the serving jobs, over the raw tables
registered as views under their own names. ``{at}`` stands for the run clock."""

from feedlake.plans.countries_sql import CLEANED_COUNTRIES_CTE
from feedlake.plans.crypto_sql import CLEANED_CRYPTO_CTE
from feedlake.plans.news_sql import CLEANED_NEWS_CTE
from feedlake.plans.weather_sql import CLEANED_WEATHER_CTE

CONFORM_SERVING_SCHEMA_SQL = "WITH " + CLEANED_COUNTRIES_CTE + r"""
SELECT country_name, official_name, region, subregion, population, area, primary_timezone,
       CAST(NULL AS VARCHAR) AS flag_url, ingestion_date, ingested_at
FROM cleaned
WHERE coalesce(length(country_name) <= 100, true) AND coalesce(length(official_name) <= 200, true)
  AND coalesce(length(region) <= 50, true) AND coalesce(length(subregion) <= 100, true)
  AND coalesce(length(primary_timezone) <= 50, true) AND coalesce(length(ingestion_date) <= 20, true)"""


def _cells(table: str, limits: dict[str, int]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, ingestion_date, length({c}) AS len, {n} AS lim FROM {table}_clean"
        for c, n in limits.items())


_LIMITS = {
    "weather": {"city": 50, "weather_description": 50, "timezone": 50, "ingestion_date": 20},
    "news": {"article_id": 100, "source": 100, "source_name": 100, "country": 100, "category": 100,
             "language": 20, "ingestion_date": 20},
    "crypto": {"coin_id": 50, "name": 50, "symbol": 20, "ingestion_date": 20},
    "countries": {"official_name": 200, "country_name": 100, "subregion": 100, "region": 50,
                  "primary_timezone": 50, "ingestion_date": 20},
}


def _with_all_cleaned(body: str) -> str:
    return ("WITH weather_clean AS (WITH " + CLEANED_WEATHER_CTE + " SELECT * FROM cleaned), "
            "news_clean AS (WITH " + CLEANED_NEWS_CTE + " SELECT * FROM cleaned), "
            "crypto_clean AS (WITH " + CLEANED_CRYPTO_CTE + " SELECT * FROM cleaned), "
            "countries_clean AS (WITH " + CLEANED_COUNTRIES_CTE + " SELECT * FROM cleaned) " + body)


SERVING_LENGTH_VIOLATIONS_SQL = _with_all_cleaned(
    "SELECT table_name, column_name, ingestion_date, count(*) AS violations, CAST(max(len) AS INTEGER) AS max_length "
    "FROM (" + " UNION ALL ".join(_cells(t, lim) for t, lim in _LIMITS.items()) + ") "
    "WHERE len > lim GROUP BY 1, 2, 3")

DATASET_ROW_COUNTS_SQL = _with_all_cleaned(r"""
SELECT 'weather' AS dataset, ingestion_date, city, count(*) AS rows FROM weather_clean GROUP BY ROLLUP (ingestion_date, city)
UNION ALL SELECT 'news', ingestion_date, NULL, count(*) FROM news_clean GROUP BY ROLLUP (ingestion_date)
UNION ALL SELECT 'crypto', ingestion_date, NULL, count(*) FROM crypto_clean GROUP BY ROLLUP (ingestion_date)
UNION ALL SELECT 'countries', ingestion_date, NULL, count(*) FROM countries_clean GROUP BY ROLLUP (ingestion_date)""")

PUBLISH_SERVING_SQL = _with_all_cleaned(
    "SELECT table_name, ingestion_date, count(*) FILTER (WHERE ok) AS rows, count(*) FILTER (WHERE NOT ok) AS rejected FROM ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, ingestion_date, "
        + " AND ".join(f"coalesce(length({c}) <= {n}, true)" for c, n in lim.items())
        + f" AS ok FROM {t}_clean" for t, lim in _LIMITS.items())
    + ") GROUP BY 1, 2")
