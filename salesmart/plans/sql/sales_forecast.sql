WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END AS odate
  FROM order_lines
), used AS (
  SELECT market, sub_category, coalesce(sales, 0) AS sales,
         (year(odate) - 2011) * 12 + month(odate) AS t
  FROM l WHERE year(odate) BETWEEN 2011 AND 2014
), grid AS (
  SELECT s.market, s.sub_category, m.t, coalesce(sum(u.sales), 0) AS y
  FROM (SELECT DISTINCT market, sub_category FROM used) s
  CROSS JOIN (SELECT unnest(range(1, 49)) AS t) m
  LEFT JOIN used u ON u.t = m.t AND u.market IS NOT DISTINCT FROM s.market
                  AND u.sub_category IS NOT DISTINCT FROM s.sub_category
  GROUP BY ALL
), centred AS (
  SELECT *, t - avg(t) OVER w AS dt, y - avg(y) OVER w AS dy, avg(t) OVER w AS mt, avg(y) OVER w AS my
  FROM grid WINDOW w AS (PARTITION BY market, sub_category, t % 12)
), slopes AS (
  SELECT market, sub_category, sum(dt * dy) / sum(dt * dt) AS slope FROM centred GROUP BY ALL
)
SELECT c.market, c.sub_category, make_date(2015, CAST(c.t AS INTEGER), 1) AS month,
       c.my + s.slope * (c.t + 48 - c.mt) AS forecast_sales
FROM centred c JOIN slopes s ON c.market IS NOT DISTINCT FROM s.market
                            AND c.sub_category IS NOT DISTINCT FROM s.sub_category
WHERE c.t <= 12
