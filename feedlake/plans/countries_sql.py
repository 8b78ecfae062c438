"""Reference SQL (DuckDB dialect) for the country jobs, over the raw tables
registered as views under their own names. ``{at}`` stands for the run clock."""

CLEANED_COUNTRIES_CTE = r"""
cleaned AS (
  SELECT name.common AS country_name, name.official AS official_name, region, subregion, population, area,
    timezones[1] AS primary_timezone, ingestion_date, {at} AS ingested_at, fetched_at
  FROM country_records
  WHERE name.common IS NOT NULL AND population IS NOT NULL AND population >= 0 AND area IS NOT NULL
), daily AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY country_name, ingestion_date
      ORDER BY fetched_at DESC, official_name NULLS FIRST, region NULLS FIRST, subregion NULLS FIRST,
               primary_timezone NULLS FIRST, population NULLS FIRST, area NULLS FIRST) AS rn
    FROM cleaned) WHERE rn = 1
)"""

CLEAN_COUNTRIES_SQL = "WITH " + CLEANED_COUNTRIES_CTE + " SELECT * EXCLUDE (fetched_at) FROM cleaned"

COUNTRY_HISTORY_SQL = "WITH " + CLEANED_COUNTRIES_CTE + r""", o AS (
  SELECT *, lag(official_name) OVER w AS p1, lag(region) OVER w AS p2, lag(subregion) OVER w AS p3,
         lag(primary_timezone) OVER w AS p4, row_number() OVER w AS n
  FROM daily WINDOW w AS (PARTITION BY country_name ORDER BY ingestion_date)
), s AS (
  SELECT country_name, official_name, region, subregion, primary_timezone, ingestion_date AS valid_from FROM o
  WHERE n = 1 OR p1 IS DISTINCT FROM official_name OR p2 IS DISTINCT FROM region
     OR p3 IS DISTINCT FROM subregion OR p4 IS DISTINCT FROM primary_timezone
)
SELECT *, lead(valid_from) OVER (PARTITION BY country_name ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY country_name ORDER BY valid_from) IS NULL AS is_current
FROM s"""

COUNTRY_SNAPSHOT_DIFF_SQL = "WITH " + CLEANED_COUNTRIES_CTE + r""", days AS (
  SELECT ingestion_date, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS prev_date
  FROM (SELECT DISTINCT ingestion_date FROM daily)
)
SELECT d.ingestion_date, d.prev_date,
  (SELECT count(*) FROM daily c WHERE c.ingestion_date = d.ingestion_date
     AND c.country_name NOT IN (SELECT country_name FROM daily p WHERE p.ingestion_date = d.prev_date)) AS added,
  (SELECT count(*) FROM daily p WHERE p.ingestion_date = d.prev_date
     AND p.country_name NOT IN (SELECT country_name FROM daily c WHERE c.ingestion_date = d.ingestion_date)) AS removed,
  (SELECT count(*) FROM daily c JOIN daily p ON c.country_name = p.country_name
     WHERE c.ingestion_date = d.ingestion_date AND p.ingestion_date = d.prev_date
       AND (c.official_name IS DISTINCT FROM p.official_name OR c.region IS DISTINCT FROM p.region
         OR c.subregion IS DISTINCT FROM p.subregion OR c.primary_timezone IS DISTINCT FROM p.primary_timezone
         OR c.population IS DISTINCT FROM p.population OR c.area IS DISTINCT FROM p.area)) AS changed
FROM days d WHERE d.prev_date IS NOT NULL"""

REGION_POPULATION_ROLLUP_SQL = "WITH " + CLEANED_COUNTRIES_CTE + r"""
SELECT ingestion_date, 'subregion' AS level, region, subregion, count(*) AS countries, sum(population) AS population
FROM daily GROUP BY ingestion_date, region, subregion
UNION ALL
SELECT ingestion_date, 'region', region, NULL, count(*), sum(population) FROM daily GROUP BY ingestion_date, region
UNION ALL
SELECT ingestion_date, 'all', NULL, NULL, count(*), sum(population) FROM daily GROUP BY ingestion_date"""

TIMEZONE_COVERAGE_SQL = r"""
WITH z AS (
  SELECT ingestion_date, regexp_replace(name.common, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS n, unnest(timezones) AS timezone
  FROM country_records WHERE name.common IS NOT NULL
)
SELECT ingestion_date, timezone, count(DISTINCT n) AS countries FROM z WHERE timezone IS NOT NULL GROUP BY 1, 2"""

_REGIONS_CTE = r""", keyed AS (
  SELECT lower(regexp_replace(country_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS name_key, ingestion_date, region FROM cleaned
), regions AS (
  SELECT name_key, min(region) AS region FROM keyed k
  WHERE ingestion_date = (SELECT max(ingestion_date) FROM keyed k2 WHERE k2.name_key = k.name_key)
  GROUP BY name_key
)"""

COUNTRY_REGIONS_CTE = CLEANED_COUNTRIES_CTE + _REGIONS_CTE
