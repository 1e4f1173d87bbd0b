WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END AS odate
  FROM order_lines
)
SELECT CAST(year(odate) AS INTEGER) AS year, CAST(month(odate) AS INTEGER) AS month, market,
       COUNT(*) AS line_count, SUM(sales) AS sales_total, SUM(profit) AS profit_total
FROM l GROUP BY 1, 2, 3
