WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END AS odate
  FROM order_lines
)
, b AS (SELECT MIN(odate) AS lo, MAX(odate) AS hi FROM l)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       dayname(d) AS day_name, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(quarter(d) AS INTEGER) AS quarter,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT CAST(g.d AS DATE) AS d FROM b,
      generate_series(make_date(year(b.lo), 1, 1), make_date(year(b.hi), 12, 31), INTERVAL 1 DAY) AS g(d)
      WHERE b.lo IS NOT NULL)
