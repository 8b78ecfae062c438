"""Reference SQL (DuckDB dialect) for the raw-zone jobs, over the raw tables
registered as views under their own names."""

_LANDINGS = r"""
landings AS (
  SELECT 'weather' AS dataset, ingestion_date, fetched_at AS landed FROM forecast_docs
  UNION ALL SELECT 'news', ingestion_date, fetched_at FROM news_responses
  UNION ALL SELECT 'crypto', ingestion_date, landed_at FROM coin_quotes
  UNION ALL SELECT 'countries', ingestion_date, fetched_at FROM country_records
  UNION ALL SELECT 'raw', ingestion_date, landed_at FROM landed_objects
)"""

DATA_FRESHNESS_SQL = "WITH " + _LANDINGS + r"""
SELECT dataset, max(ingestion_date) AS latest_day, max(landed) AS latest_landing,
  count(DISTINCT ingestion_date) AS days_present,
  CAST(60 - count(DISTINCT ingestion_date) FILTER (WHERE ingestion_date BETWEEN '2026-03-01' AND '2026-04-29') AS BIGINT) AS days_missing
FROM landings GROUP BY dataset"""

LATE_ARRIVALS_SQL = "WITH " + _LANDINGS + r"""
SELECT dataset, ingestion_date, count(*) AS late_rows,
  max((epoch_us(landed) - epoch_us(CAST(CAST(ingestion_date AS DATE) AS TIMESTAMP))) / 3600000000.0) AS max_delay_hours
FROM landings
WHERE dataset <> 'countries' AND CAST(timezone('UTC', landed) AS DATE) > CAST(ingestion_date AS DATE)
GROUP BY 1, 2"""

EXACT_DUPLICATE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated"
    for t in ["locations", "country_records", "forecast_docs", "news_responses", "coin_quotes", "landed_objects"])

AUDIT_RAW_ARRIVALS_SQL = r"""
WITH entities AS (
  SELECT 'weather_' || city AS entity FROM locations WHERE active
  UNION ALL SELECT 'news' UNION ALL SELECT 'crypto' UNION ALL SELECT 'countries'
), days AS (
  SELECT strftime(d, '%Y-%m-%d') AS ingestion_date
  FROM (SELECT unnest(generate_series(DATE '2026-03-01', DATE '2026-04-29', INTERVAL 1 DAY)) AS d)
)
SELECT d.ingestion_date, e.entity,
  (SELECT count(*) FROM landed_objects o
    WHERE contains(o.object_key, d.ingestion_date) AND split_part(o.object_key, '/', 3) = e.entity) AS arrived,
  (SELECT count(*) FROM landed_objects o
    WHERE contains(o.object_key, d.ingestion_date) AND split_part(o.object_key, '/', 3) = e.entity) = 0 AS missing
FROM days d, entities e"""

LAND_RAW_PAYLOADS_SQL = r"""
SELECT source, split_part(object_key, '/', 3) AS entity, ingestion_date, count(*) AS objects, sum(size_bytes) AS bytes
FROM landed_objects GROUP BY 1, 2, 3"""

STREAM_ARRIVAL_MONITOR_SQL = r"""
SELECT source, ingestion_date, count(*) AS objects, sum(size_bytes) AS bytes,
  count(*) FILTER (WHERE size_bytes = 0) AS empty,
  count(*) FILTER (WHERE CAST(timezone('UTC', landed_at) AS DATE) > CAST(ingestion_date AS DATE)) AS late
FROM landed_objects GROUP BY 1, 2"""
