WITH incoming AS (
  SELECT city, state, country, MIN(region) AS region, CAST(('0x' || substr(md5(CASE WHEN city IS NULL THEN 'N' ELSE 'S' || CAST(length(city) AS VARCHAR) || ':' || city END || '|' || CASE WHEN state IS NULL THEN 'N' ELSE 'S' || CAST(length(state) AS VARCHAR) || ':' || state END || '|' || CASE WHEN country IS NULL THEN 'N' ELSE 'S' || CAST(length(country) AS VARCHAR) || ':' || country END), 1, 15)) AS BIGINT) AS location_key FROM order_lines GROUP BY 1, 2, 3
), stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY city, state, country ORDER BY region NULLS LAST, location_key NULLS LAST) AS rn FROM known_locations
  ) WHERE rn = 1
)
SELECT * FROM stored
UNION ALL
SELECT i.* FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.city IS NOT DISTINCT FROM i.city AND s.state IS NOT DISTINCT FROM i.state AND s.country IS NOT DISTINCT FROM i.country)
