"""Reference SQL (DuckDB dialect) for the news jobs, over the raw tables registered
as views under their own names. ``{at}`` stands for the run clock."""

#: Every results element with its envelope fields and 1-based position.
NEWS_ARTICLES_CTE = r"""
arts AS (
  SELECT response_id, ingestion_date, fetched_at, u.position AS position, u.a AS a
  FROM news_responses,
       (SELECT unnest(range(1, len(results) + 1)) AS position, unnest(results) AS a) u
), kept AS (
  SELECT * FROM arts
  WHERE a.title IS NOT NULL AND length(a.title) > 5 AND a.description IS NOT NULL
    AND NOT contains(a.description, 'ONLY AVAILABLE') AND a.duplicate = false
)"""

_JOIN = "CASE WHEN {c} IS NULL THEN NULL ELSE coalesce(array_to_string(list_filter({c}, lambda x: x IS NOT NULL), ', '), '') END"

CLEANED_NEWS_CTE = NEWS_ARTICLES_CTE + r""", cleaned AS (
  SELECT a.article_id, a.title, a.description, a.link AS url, a.source_id AS source, a.source_name,
    a.source_priority, a."language",
    """ + _JOIN.format(c="a.country") + r""" AS country,
    """ + _JOIN.format(c="a.category") + r""" AS category,
    """ + _JOIN.format(c="a.keywords") + r""" AS keywords,
    CASE WHEN regexp_full_match(a.pubDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN timezone('UTC', TRY_STRPTIME(a.pubDate, '%Y-%m-%d %H:%M:%S')) END AS published_at,
    a.duplicate AS is_duplicate, ingestion_date, {at} AS ingested_at,
    response_id, position, fetched_at
  FROM kept
)"""

CLEAN_NEWS_SQL = "WITH " + CLEANED_NEWS_CTE + " SELECT * EXCLUDE (response_id, position, fetched_at) FROM cleaned"

NEWS_QUARANTINE_SQL = "WITH " + NEWS_ARTICLES_CTE + r"""
SELECT response_id, CAST(position AS INTEGER) AS position, a.article_id, ingestion_date,
  CASE WHEN a.title IS NULL THEN 'null_title'
       WHEN length(a.title) <= 5 THEN 'short_title'
       WHEN a.description IS NULL THEN 'null_description'
       WHEN contains(a.description, 'ONLY AVAILABLE') THEN 'paywalled'
       WHEN a.duplicate THEN 'flagged_duplicate'
       WHEN a.duplicate IS NULL THEN 'null_flag' END AS reason
FROM arts
WHERE NOT coalesce(a.title IS NOT NULL AND length(a.title) > 5 AND a.description IS NOT NULL
    AND NOT contains(a.description, 'ONLY AVAILABLE') AND a.duplicate = false, false)"""

NEWS_SOURCE_DAILY_SQL = "WITH " + CLEANED_NEWS_CTE + r"""
SELECT source, ingestion_date, count(*) AS articles, count(DISTINCT article_id) AS distinct_articles
FROM cleaned GROUP BY 1, 2"""

#: Keywords of kept articles, trimmed of white space and lower-cased, once per article row.
KEYWORDS_CTE = NEWS_ARTICLES_CTE + r""", kw AS (
  SELECT ingestion_date, response_id, position,
    list_distinct(list_filter(list_transform(a.keywords,
        lambda x: lower(regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))), lambda x: x IS NOT NULL AND x <> '')) AS ks
  FROM kept
), occ AS (SELECT ingestion_date, unnest(ks) AS keyword FROM kw
), daily AS (SELECT ingestion_date, keyword, count(*) AS articles FROM occ GROUP BY 1, 2)"""

NEWS_KEYWORD_DAILY_SQL = "WITH " + KEYWORDS_CTE + " SELECT * FROM daily"

NEWS_KEYWORD_TRENDING_SQL = "WITH " + KEYWORDS_CTE + r""", first_day AS (SELECT min(ingestion_date) AS d FROM news_responses)
SELECT t.ingestion_date, t.keyword, t.articles,
  coalesce((SELECT sum(p.articles) FROM daily p WHERE p.keyword = t.keyword
     AND CAST(p.ingestion_date AS DATE) BETWEEN CAST(t.ingestion_date AS DATE) - 7 AND CAST(t.ingestion_date AS DATE) - 1), 0) / 7.0 AS baseline
FROM daily t
WHERE CAST(t.ingestion_date AS DATE) >= CAST((SELECT d FROM first_day) AS DATE) + 7 AND t.articles >= 10
  AND t.articles >= 3 * coalesce((SELECT sum(p.articles) FROM daily p WHERE p.keyword = t.keyword
     AND CAST(p.ingestion_date AS DATE) BETWEEN CAST(t.ingestion_date AS DATE) - 7 AND CAST(t.ingestion_date AS DATE) - 1), 0) / 7.0"""

NEWS_CATEGORY_COUNTRY_MATRIX_SQL = "WITH " + NEWS_ARTICLES_CTE + r""", norm AS (
  SELECT response_id, position,
    list_distinct(list_filter(list_transform(a.category, lambda x: lower(regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))), lambda x: x IS NOT NULL AND x <> '')) AS cats,
    list_distinct(list_filter(list_transform(a.country, lambda x: lower(regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))), lambda x: x IS NOT NULL AND x <> '')) AS ctrs
  FROM kept
), c1 AS (SELECT cats, ctrs, unnest(cats) AS category FROM norm
), c2 AS (SELECT category, unnest(ctrs) AS country FROM c1)
SELECT category, country, count(*) AS articles FROM c2 GROUP BY 1, 2"""

NEWS_PUBLISH_LAG_SQL = "WITH " + CLEANED_NEWS_CTE + r""", l AS (
  SELECT source, (epoch_us(fetched_at) - epoch_us(published_at)) / 60000000.0 AS lag FROM cleaned WHERE published_at IS NOT NULL
)
SELECT source, count(*) AS articles, quantile_cont(lag, 0.5) AS median_lag_min, quantile_cont(lag, 0.95) AS p95_lag_min
FROM l GROUP BY 1"""

NEWS_LATEST_ARTICLES_SQL = "WITH " + CLEANED_NEWS_CTE + r"""
SELECT article_id, title, description, url, source, published_at, fetched_at, ingestion_date FROM (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY fetched_at DESC, response_id DESC, position DESC) AS rn
  FROM cleaned) WHERE rn = 1"""

APPROX_DISTINCT_ARTICLES_EXACT_SQL = "WITH " + CLEANED_NEWS_CTE + r"""
SELECT source, ingestion_date, count(*) AS articles, CAST(count(DISTINCT article_id) AS DOUBLE) AS distinct_estimate
FROM cleaned GROUP BY 1, 2"""

NEWS_BY_REGION_SQL = "WITH " + NEWS_ARTICLES_CTE + r""", cc AS (
  SELECT lower(regexp_replace(name.common, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS name_key, ingestion_date, region
  FROM country_records
  WHERE name.common IS NOT NULL AND population IS NOT NULL AND population >= 0 AND area IS NOT NULL
), regions AS (
  SELECT name_key, min(region) AS region FROM cc k
  WHERE ingestion_date = (SELECT max(ingestion_date) FROM cc k2 WHERE k2.name_key = k.name_key) GROUP BY name_key
), k2 AS (SELECT *, row_number() OVER () AS rid FROM kept
), names AS (
  SELECT rid, ingestion_date, unnest(list_distinct(list_filter(list_transform(a.country,
      lambda x: lower(regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))), lambda x: x IS NOT NULL AND x <> ''))) AS name_key
  FROM k2
), m AS (SELECT DISTINCT n.rid, n.ingestion_date, r.region FROM names n JOIN regions r USING (name_key))
SELECT ingestion_date, region, count(*) AS articles FROM m GROUP BY 1, 2
UNION ALL
SELECT ingestion_date, 'unknown', count(*) FROM k2 WHERE rid NOT IN (SELECT rid FROM m) GROUP BY 1"""

STREAM_KEYWORD_WINDOWS_SQL = "WITH " + NEWS_ARTICLES_CTE + r""", kw2 AS (
  SELECT CASE WHEN regexp_full_match(a.pubDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN timezone('UTC', TRY_STRPTIME(a.pubDate, '%Y-%m-%d %H:%M:%S')) END AS published_at,
    unnest(list_distinct(list_filter(list_transform(a.keywords,
      lambda x: lower(regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))), lambda x: x IS NOT NULL AND x <> ''))) AS keyword
  FROM kept
), w AS (
  SELECT time_bucket(INTERVAL 1 HOUR, published_at) - to_hours(CAST(s AS BIGINT)) AS window_start, keyword
  FROM kw2, (SELECT unnest(range(0, 6)) AS s) WHERE published_at IS NOT NULL
)
SELECT window_start, keyword, count(*) AS articles FROM w GROUP BY 1, 2 HAVING count(*) >= 5"""

ARTICLE_ROWS_SQL = "WITH " + NEWS_ARTICLES_CTE + r"""
SELECT response_id, CAST(position AS INTEGER) AS position, a.article_id, a.title, a.description, a.pubDate,
       a.source_id, a.duplicate, ingestion_date
FROM arts"""
