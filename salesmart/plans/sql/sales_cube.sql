WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END AS odate
  FROM order_lines
), d AS (
  SELECT * EXCLUDE (year), CAST(year(odate) AS INTEGER) AS y, CAST(quarter(odate) AS INTEGER) AS q FROM l
)
SELECT CAST(2 - grouping(y) - grouping(q) AS INTEGER) AS time_depth,
       CAST(2 - grouping(market) - grouping(country) AS INTEGER) AS place_depth,
       CAST(2 - grouping(category) - grouping(sub_category) AS INTEGER) AS product_depth,
       y AS year, q AS quarter, market, country, category, sub_category,
       count(*) AS line_count, coalesce(sum(sales), 0) AS sales,
       count(DISTINCT customer_id) AS customer_count
FROM d
GROUP BY ROLLUP (y, q), ROLLUP (market, country), ROLLUP (category, sub_category)
HAVING count(*) > 0
