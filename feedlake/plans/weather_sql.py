"""Reference SQL (DuckDB dialect) for the weather jobs, over the raw tables
registered as views under their own names. Tests run each statement and compare
its rows with the Spark job's. ``{at}`` stands for the run clock literal."""

#: Typed hourly positions of every forecast document, before validation.
WEATHER_POSITIONS_CTE = r"""
pos AS (
  SELECT *, UNNEST(range(1, greatest(len(hourly."time"), len(hourly.temperature_2m),
                                     len(hourly.precipitation)) + 1)) AS position
  FROM forecast_docs
  WHERE hourly."time" IS NOT NULL AND hourly.temperature_2m IS NOT NULL
    AND hourly.precipitation IS NOT NULL
), typed AS (
  SELECT latitude, longitude, timezone, elevation,
    CAST(current_weather.temperature AS FLOAT) AS current_temp_c,
    CAST(current_weather.windspeed AS FLOAT) AS current_windspeed_kmh,
    CAST(current_weather.winddirection AS FLOAT) AS wind_direction_deg,
    current_weather.weathercode AS weather_code, current_weather.is_day AS is_day,
    CASE WHEN regexp_full_match(current_weather."time", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}')
         THEN TRY_STRPTIME(current_weather."time", '%Y-%m-%dT%H:%M') END AS observation_time,
    CASE WHEN regexp_full_match(hourly."time"[position], '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}')
         THEN TRY_STRPTIME(hourly."time"[position], '%Y-%m-%dT%H:%M') END AS forecast_hour,
    CAST(hourly.temperature_2m[position] AS FLOAT) AS temp_c,
    CAST(hourly.precipitation[position] AS FLOAT) AS precipitation_mm,
    CASE WHEN current_weather.weathercode = 0 THEN 'Clear sky'
         WHEN current_weather.weathercode = 1 THEN 'Mainly clear'
         WHEN current_weather.weathercode = 2 THEN 'Partly cloudy'
         WHEN current_weather.weathercode = 3 THEN 'Overcast'
         WHEN current_weather.weathercode IN (45, 48) THEN 'Fog'
         WHEN current_weather.weathercode IN (51, 53, 55) THEN 'Drizzle'
         WHEN current_weather.weathercode IN (61, 63, 65) THEN 'Rain'
         WHEN current_weather.weathercode IN (71, 73, 75) THEN 'Snow'
         WHEN current_weather.weathercode IN (80, 81, 82) THEN 'Showers'
         WHEN current_weather.weathercode = 95 THEN 'Thunderstorm'
         ELSE 'Unknown' END AS weather_description,
    city, ingestion_date, fetch_id, fetched_at, position
  FROM pos
)"""

#: Cleaned hourly rows with the document's fetch_id and fetched_at.
CLEANED_WEATHER_CTE = WEATHER_POSITIONS_CTE + r""", cleaned AS (
  SELECT latitude, longitude, timezone, elevation, current_temp_c, current_windspeed_kmh,
    wind_direction_deg, weather_code, is_day, observation_time, forecast_hour,
    CAST(round(temp_c, 1) AS FLOAT) AS temp_c, CAST(round(precipitation_mm, 2) AS FLOAT) AS precipitation_mm,
    weather_description, city, ingestion_date, {at} AS ingested_at, fetch_id, fetched_at
  FROM typed
  WHERE temp_c > -90 AND temp_c < 60 AND precipitation_mm >= 0 AND forecast_hour IS NOT NULL
)"""

#: The current forecast: per city and hour, the row of the latest document.
CURRENT_FORECAST_CTE = CLEANED_WEATHER_CTE + r""", cur AS (
  SELECT city, forecast_hour, temp_c, precipitation_mm, weather_description, fetch_id,
         fetched_at, ingestion_date
  FROM (SELECT *, row_number() OVER (PARTITION BY city, forecast_hour
                                     ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM cleaned)
  WHERE rn = 1
)"""

CLEAN_WEATHER_SQL = "WITH " + CLEANED_WEATHER_CTE + r"""
SELECT * EXCLUDE (fetch_id, fetched_at) FROM cleaned"""

WEATHER_LATEST_FORECAST_SQL = "WITH " + CURRENT_FORECAST_CTE + " SELECT * FROM cur"

WEATHER_DAILY_SUMMARY_SQL = "WITH " + CURRENT_FORECAST_CTE + r"""
SELECT city, CAST(forecast_hour AS DATE) AS forecast_date, count(*) AS hours,
       min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c,
       avg(CAST(temp_c AS DOUBLE)) AS avg_temp_c,
       sum(CAST(precipitation_mm AS DOUBLE)) AS total_precipitation_mm
FROM cur GROUP BY 1, 2"""

PRECIPITATION_ROLLING_24H_SQL = "WITH " + CURRENT_FORECAST_CTE + r"""
SELECT a.city, a.forecast_hour, sum(CAST(b.precipitation_mm AS DOUBLE)) AS precip_24h,
       CAST(count(*) AS INTEGER) AS hours_24h
FROM cur a JOIN cur b ON a.city = b.city
 AND b.forecast_hour > a.forecast_hour - INTERVAL 24 HOUR AND b.forecast_hour <= a.forecast_hour
GROUP BY 1, 2"""

WARM_SPELLS_SQL = "WITH " + CURRENT_FORECAST_CTE + r""", w AS (
  SELECT *, epoch(forecast_hour) // 3600 - row_number() OVER (PARTITION BY city ORDER BY forecast_hour) AS grp
  FROM cur WHERE temp_c >= 30.0
)
SELECT city, min(forecast_hour) AS start_hour, max(forecast_hour) AS end_hour,
       CAST(count(*) AS INTEGER) AS hours, max(temp_c) AS max_temp_c
FROM w GROUP BY city, grp HAVING count(*) >= 6"""

TEMPERATURE_ANOMALIES_SQL = "WITH " + CURRENT_FORECAST_CTE + r""", s AS (
  SELECT city, avg(CAST(temp_c AS DOUBLE)) AS m, stddev_pop(CAST(temp_c AS DOUBLE)) AS sd FROM cur GROUP BY city
)
SELECT c.city, c.forecast_hour, c.temp_c, (c.temp_c - s.m) / s.sd AS z
FROM cur c JOIN s USING (city)
WHERE s.sd > 0 AND abs(c.temp_c - s.m) > 3 * s.sd"""

WEATHER_CODE_MIX_SQL = "WITH " + WEATHER_POSITIONS_CTE + r""", labelled AS (
  SELECT city, ingestion_date,
    CASE WHEN current_weather.weathercode = 0 THEN 'Clear sky'
         WHEN current_weather.weathercode = 1 THEN 'Mainly clear'
         WHEN current_weather.weathercode = 2 THEN 'Partly cloudy'
         WHEN current_weather.weathercode = 3 THEN 'Overcast'
         WHEN current_weather.weathercode IN (45, 48) THEN 'Fog'
         WHEN current_weather.weathercode IN (51, 53, 55) THEN 'Drizzle'
         WHEN current_weather.weathercode IN (61, 63, 65) THEN 'Rain'
         WHEN current_weather.weathercode IN (71, 73, 75) THEN 'Snow'
         WHEN current_weather.weathercode IN (80, 81, 82) THEN 'Showers'
         WHEN current_weather.weathercode = 95 THEN 'Thunderstorm'
         ELSE 'Unknown' END AS weather_description
  FROM forecast_docs
)
SELECT city, ingestion_date, weather_description, count(*) AS documents FROM labelled GROUP BY 1, 2, 3"""

WEATHER_QUALITY_REPORT_SQL = "WITH " + WEATHER_POSITIONS_CTE + r""", arrived AS (
  SELECT city, ingestion_date, count(*) AS documents,
    sum(CASE WHEN hourly."time" IS NULL OR hourly.temperature_2m IS NULL OR hourly.precipitation IS NULL THEN 0
             ELSE greatest(len(hourly."time"), len(hourly.temperature_2m), len(hourly.precipitation)) END) AS positions
  FROM forecast_docs GROUP BY 1, 2
), kept AS (
  SELECT city, ingestion_date, count(*) AS kept FROM typed
  WHERE temp_c > -90 AND temp_c < 60 AND precipitation_mm >= 0 AND forecast_hour IS NOT NULL GROUP BY 1, 2
)
SELECT a.city, a.ingestion_date, a.documents, CAST(a.positions AS BIGINT) AS positions,
       coalesce(k.kept, 0) AS kept, CAST(a.positions - coalesce(k.kept, 0) AS BIGINT) AS dropped
FROM arrived a LEFT JOIN kept k USING (city, ingestion_date)"""

WEATHER_QUARANTINE_SQL = "WITH " + WEATHER_POSITIONS_CTE + r"""
SELECT fetch_id, city, ingestion_date, CAST(NULL AS INTEGER) AS position, 'no_hourly' AS reason
FROM forecast_docs
WHERE hourly IS NULL OR hourly."time" IS NULL OR hourly.temperature_2m IS NULL OR hourly.precipitation IS NULL
UNION ALL
SELECT fetch_id, city, ingestion_date, CAST(position AS INTEGER),
  CASE WHEN forecast_hour IS NULL THEN 'bad_time'
       WHEN temp_c IS NULL THEN 'null_temp'
       WHEN NOT (temp_c > -90 AND temp_c < 60) THEN 'temp_out_of_range'
       WHEN precipitation_mm IS NULL THEN 'null_precip'
       WHEN NOT (precipitation_mm >= 0) THEN 'negative_precip' END
FROM typed
WHERE NOT coalesce(temp_c > -90 AND temp_c < 60 AND precipitation_mm >= 0 AND forecast_hour IS NOT NULL, false)"""

FORECAST_REVISION_DRIFT_SQL = "WITH " + CURRENT_FORECAST_CTE + r"""
SELECT CAST(date_diff('day', CAST(c.ingestion_date AS DATE), CAST(c.forecast_hour AS DATE)) AS INTEGER) AS lead_days,
       count(*) AS pairs, avg(abs(CAST(c.temp_c AS DOUBLE) - CAST(r.temp_c AS DOUBLE))) AS mean_abs_diff
FROM cleaned c JOIN cur r ON c.city = r.city AND c.forecast_hour = r.forecast_hour
WHERE c.fetch_id <> r.fetch_id
GROUP BY 1"""

_HAVERSINE = r"""2 * 6371.0088 * asin(least(1.0, sqrt(
    pow(sin(radians({lat2} - {lat1}) / 2), 2)
    + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""

DOC_LOCATION_MATCH_SQL = r"""
WITH d AS (SELECT DISTINCT ON (fetch_id) fetch_id, city, latitude, longitude FROM forecast_docs)
SELECT d.fetch_id, d.city, """ + _HAVERSINE.format(lat1="d.latitude", lon1="d.longitude", lat2="l.latitude", lon2="l.longitude") + r""" AS distance_km,
       """ + _HAVERSINE.format(lat1="d.latitude", lon1="d.longitude", lat2="l.latitude", lon2="l.longitude") + r""" > 25 AS far
FROM d LEFT JOIN locations l ON d.city = l.city"""

NEAREST_LOCATION_SQL = r"""
WITH d AS (SELECT DISTINCT ON (fetch_id) fetch_id, city, latitude, longitude FROM forecast_docs),
c AS (
  SELECT d.fetch_id, d.city, l.city AS cand, """ + _HAVERSINE.format(lat1="d.latitude", lon1="d.longitude", lat2="l.latitude", lon2="l.longitude") + r""" AS distance_km
  FROM d CROSS JOIN (SELECT * FROM locations WHERE active) l
)
SELECT fetch_id, cand AS nearest_city, distance_km, cand = city AS matches_tag
FROM (SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY distance_km, cand) AS rn FROM c)
WHERE rn = 1"""

WEATHER_BY_REGION_SQL = "WITH " + CURRENT_FORECAST_CTE + r""", cc AS (
  SELECT regexp_replace(name.common, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS k, ingestion_date, region
  FROM country_records
  WHERE name.common IS NOT NULL AND population IS NOT NULL AND population >= 0 AND area IS NOT NULL
), reg AS (
  SELECT k, min(region) AS region FROM cc c
  WHERE ingestion_date = (SELECT max(ingestion_date) FROM cc c2 WHERE c2.k = c.k) GROUP BY k
), lr AS (
  SELECT l.city, r.region FROM locations l
  LEFT JOIN reg r ON r.k = regexp_replace(l.country, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
)
SELECT coalesce(lr.region, 'unknown') AS region, CAST(cur.forecast_hour AS DATE) AS forecast_date,
  count(DISTINCT cur.city) AS cities, count(*) AS hours, avg(CAST(cur.temp_c AS DOUBLE)) AS avg_temp_c
FROM cur LEFT JOIN lr ON cur.city = lr.city GROUP BY 1, 2"""

FORECAST_HOUR_POSITIONS_SQL = "WITH " + WEATHER_POSITIONS_CTE + " SELECT * FROM typed"
