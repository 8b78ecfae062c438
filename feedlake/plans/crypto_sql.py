"""Reference SQL (DuckDB dialect) for the coin market jobs, over the raw tables
registered as views under their own names. ``{at}`` stands for the run clock."""

#: Cleaned quotes with the source row's fetched_at.
CLEANED_CRYPTO_CTE = r"""
typed AS (
  SELECT id AS coin_id, symbol, name, CAST(current_price AS FLOAT) AS price_usd, market_cap,
    market_cap_rank AS rank, TRY_CAST(trunc(total_volume) AS BIGINT) AS volume_24h,
    CAST(high_24h AS FLOAT) AS high_24h, CAST(low_24h AS FLOAT) AS low_24h,
    CAST(price_change_24h AS FLOAT) AS price_change_24h,
    CAST(price_change_percentage_24h AS FLOAT) AS price_change_24h_pct,
    CAST(circulating_supply AS FLOAT) AS circulating_supply, CAST(total_supply AS FLOAT) AS total_supply,
    CAST(max_supply AS FLOAT) AS max_supply, CAST(ath AS FLOAT) AS ath,
    CAST(ath_change_percentage AS FLOAT) AS ath_change_percentage,
    TRY_CAST(ath_date AS TIMESTAMPTZ) AS ath_date, TRY_CAST(last_updated AS TIMESTAMPTZ) AS last_updated,
    CAST(roi.percentage AS FLOAT) AS roi_pct, ingestion_date, fetched_at
  FROM coin_quotes
), cleaned AS (
  SELECT coin_id, symbol, name, CAST(round(price_usd, 4) AS FLOAT) AS price_usd, market_cap, rank,
    volume_24h, high_24h, low_24h, price_change_24h,
    CAST(round(price_change_24h_pct, 2) AS FLOAT) AS price_change_24h_pct, circulating_supply,
    total_supply, max_supply, ath, CAST(round(ath_change_percentage, 2) AS FLOAT) AS ath_change_percentage,
    ath_date, last_updated, roi_pct, ingestion_date, {at} AS ingested_at, fetched_at
  FROM typed WHERE coin_id IS NOT NULL AND price_usd > 0
), daycoin AS (
  SELECT ingestion_date, coin_id, market_cap, price_usd FROM (
    SELECT *, row_number() OVER (PARTITION BY ingestion_date, coin_id
      ORDER BY last_updated DESC NULLS LAST, market_cap DESC, price_usd DESC) AS rn
    FROM cleaned WHERE market_cap IS NOT NULL) WHERE rn = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ingestion_date ORDER BY market_cap DESC, coin_id) AS r FROM daycoin
), ohlc AS (
  SELECT coin_id, ingestion_date,
    arg_min(price_usd, (last_updated, price_usd)) AS open, max(price_usd) AS high, min(price_usd) AS low,
    arg_max(price_usd, (last_updated, price_usd)) AS close, count(*) AS quotes
  FROM cleaned WHERE last_updated IS NOT NULL GROUP BY 1, 2
), rets AS (
  SELECT o.coin_id, o.ingestion_date,
    CASE WHEN o.close > 0 AND p.close > 0 THEN ln(CAST(o.close AS DOUBLE) / CAST(p.close AS DOUBLE)) END AS ret
  FROM ohlc o LEFT JOIN ohlc p ON o.coin_id = p.coin_id
   AND CAST(p.ingestion_date AS DATE) = CAST(o.ingestion_date AS DATE) - 1
), listed_days AS (SELECT count(DISTINCT ingestion_date) AS n FROM ranked WHERE r <= 10
), usual AS (
  SELECT coin_id FROM ranked WHERE r <= 10 GROUP BY coin_id
  HAVING count(DISTINCT ingestion_date) * 2 >= (SELECT n FROM listed_days)
)"""

CLEAN_CRYPTO_SQL = "WITH " + CLEANED_CRYPTO_CTE + " SELECT * EXCLUDE (fetched_at) FROM cleaned"

TOP_K_BY_MARKET_CAP_SQL = "WITH " + CLEANED_CRYPTO_CTE + r"""
SELECT ingestion_date, CAST(r AS INTEGER) AS rank_in_day, coin_id, market_cap, price_usd FROM ranked WHERE r <= 10"""

COIN_DAILY_OHLC_SQL = "WITH " + CLEANED_CRYPTO_CTE + " SELECT * FROM ohlc"

COIN_VOLATILITY_7D_SQL = "WITH " + CLEANED_CRYPTO_CTE + r"""
SELECT a.coin_id, a.ingestion_date, a.ret,
  CASE WHEN count(b.ret) >= 5 THEN stddev_samp(b.ret) END AS vol_7d
FROM rets a JOIN rets b ON a.coin_id = b.coin_id
 AND CAST(b.ingestion_date AS DATE) BETWEEN CAST(a.ingestion_date AS DATE) - 6 AND CAST(a.ingestion_date AS DATE)
GROUP BY a.coin_id, a.ingestion_date, a.ret"""

MARKET_DOMINANCE_SQL = "WITH " + CLEANED_CRYPTO_CTE + r""", tot AS (
  SELECT ingestion_date, sum(market_cap) AS total FROM daycoin GROUP BY 1
), top AS (SELECT ingestion_date, coin_id, market_cap FROM ranked WHERE r <= 10
), other AS (
  SELECT t.ingestion_date, 'other' AS coin_id,
         CAST(t.total - coalesce((SELECT sum(market_cap) FROM top WHERE top.ingestion_date = t.ingestion_date), 0) AS BIGINT) AS market_cap
  FROM tot t
)
SELECT x.ingestion_date, x.coin_id, x.market_cap, CAST(x.market_cap AS DOUBLE) / CAST(t.total AS DOUBLE) AS share
FROM (SELECT * FROM top UNION ALL SELECT * FROM other) x JOIN tot t USING (ingestion_date)"""

COIN_RANK_CHANGES_SQL = "WITH " + CLEANED_CRYPTO_CTE + r"""
SELECT a.ingestion_date, a.coin_id, CAST(a.r AS INTEGER) AS day_rank, CAST(p.r AS INTEGER) AS prev_rank,
       CAST(p.r - a.r AS INTEGER) AS rank_change
FROM ranked a LEFT JOIN ranked p ON a.coin_id = p.coin_id
 AND CAST(p.ingestion_date AS DATE) = CAST(a.ingestion_date AS DATE) - 1
WHERE a.r <= 100"""

COIN_RETURN_CORRELATION_SQL = "WITH " + CLEANED_CRYPTO_CTE + r""", ur AS (
  SELECT * FROM rets WHERE coin_id IN (SELECT coin_id FROM usual) AND ret IS NOT NULL
)
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS days, corr(a.ret, b.ret) AS correlation
FROM ur a JOIN ur b ON a.ingestion_date = b.ingestion_date AND a.coin_id < b.coin_id
GROUP BY 1, 2 HAVING count(*) >= 10"""

COIN_PRICE_SPIKES_SQL = "WITH " + CLEANED_CRYPTO_CTE + r""", med AS (
  SELECT coin_id, ingestion_date, quantile_cont(CAST(price_usd AS DOUBLE), 0.5) AS median_price FROM cleaned GROUP BY 1, 2
)
SELECT c.coin_id, c.ingestion_date, c.last_updated, c.price_usd, m.median_price
FROM cleaned c JOIN med m USING (coin_id, ingestion_date)
WHERE m.median_price > 0 AND abs(c.price_usd / m.median_price - 1) > 0.2"""

COIN_MARKET_CAP_CONSISTENCY_SQL = "WITH " + CLEANED_CRYPTO_CTE + r"""
SELECT ingestion_date, count(*) AS checked,
  count(*) FILTER (WHERE abs(CAST(market_cap AS DOUBLE) / (CAST(price_usd AS DOUBLE) * CAST(circulating_supply AS DOUBLE)) - 1) > 0.01) AS inconsistent
FROM cleaned
WHERE market_cap IS NOT NULL AND price_usd IS NOT NULL AND circulating_supply IS NOT NULL
  AND CAST(price_usd AS DOUBLE) * CAST(circulating_supply AS DOUBLE) > 0
GROUP BY 1"""

STALE_QUOTES_SQL = r"""
SELECT ingestion_date, count(*) AS quotes,
  count(*) FILTER (WHERE TRY_CAST(last_updated AS TIMESTAMPTZ) IS NULL) AS unparseable,
  count(*) FILTER (WHERE TRY_CAST(last_updated AS TIMESTAMPTZ) < fetched_at - INTERVAL 1 HOUR) AS stale,
  count(*) FILTER (WHERE CAST(timezone('UTC', landed_at) AS DATE) > CAST(ingestion_date AS DATE)) AS late
FROM coin_quotes GROUP BY 1"""

COIN_LATEST_SNAPSHOT_SQL = "WITH " + CLEANED_CRYPTO_CTE + r"""
SELECT coin_id, symbol, name, price_usd, market_cap, rank, last_updated, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY fetched_at DESC, last_updated DESC NULLS LAST,
    price_usd DESC, symbol DESC, name DESC, market_cap DESC, rank DESC) AS rn FROM cleaned) WHERE rn = 1"""

COIN_SYMBOL_HISTORY_SQL = "WITH " + CLEANED_CRYPTO_CTE + r""", d AS (
  SELECT DISTINCT coin_id, fetched_at, symbol, name FROM cleaned
), o AS (
  SELECT *, lag(symbol) OVER w AS ps, lag(name) OVER w AS pn, row_number() OVER w AS rn FROM d
  WINDOW w AS (PARTITION BY coin_id ORDER BY fetched_at, symbol NULLS FIRST, name NULLS FIRST)
), s AS (
  SELECT coin_id, symbol, name, fetched_at AS valid_from FROM o
  WHERE rn = 1 OR ps IS DISTINCT FROM symbol OR pn IS DISTINCT FROM name
)
SELECT coin_id, symbol, name, valid_from, lead(valid_from) OVER (PARTITION BY coin_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY coin_id ORDER BY valid_from) IS NULL AS is_current
FROM s"""

COIN_HOURLY_ASOF_SQL = "WITH " + CLEANED_CRYPTO_CTE + r""", q AS (
  SELECT coin_id, last_updated, price_usd FROM cleaned
  WHERE last_updated IS NOT NULL AND coin_id IN (SELECT coin_id FROM usual)
), grid AS (
  SELECT u.coin_id, g.hour FROM usual u,
    (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-01 00:00:00+00', TIMESTAMPTZ '2026-04-29 23:00:00+00', INTERVAL 1 HOUR)) AS hour) g
)
SELECT g.coin_id, g.hour, x.price_usd, x.last_updated AS as_of
FROM grid g LEFT JOIN LATERAL (
  SELECT price_usd, last_updated FROM q WHERE q.coin_id = g.coin_id AND q.last_updated <= g.hour
  ORDER BY last_updated DESC, price_usd DESC LIMIT 1) x ON true"""

STREAM_COIN_HOURLY_BARS_SQL = "WITH " + CLEANED_CRYPTO_CTE + r"""
SELECT coin_id, time_bucket(INTERVAL 1 HOUR, last_updated) AS window_start,
  arg_min(price_usd, (last_updated, price_usd)) AS open, max(price_usd) AS high, min(price_usd) AS low,
  arg_max(price_usd, (last_updated, price_usd)) AS close, count(*) AS quotes
FROM cleaned WHERE last_updated IS NOT NULL GROUP BY 1, 2"""

STREAM_QUOTE_DEDUP_SQL = r"""
SELECT id, current_price, last_updated, ingestion_date, fetched_at, landed_at FROM (SELECT DISTINCT * FROM coin_quotes)"""
