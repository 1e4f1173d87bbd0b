WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END AS odate
  FROM order_lines
)
SELECT order_id, order_date, customer_id, customer_name, product_id, product_name, sales, quantity, profit, discount, shipping_cost, category, sub_category, city, state, country, region, segment, order_priority, ship_mode, year, market, batch_id, arrival_time, customer_group, event_time, file_name,
       CAST((row_number() OVER (ORDER BY odate NULLS LAST, order_id NULLS LAST, order_date NULLS LAST, customer_id NULLS LAST, customer_name NULLS LAST, product_id NULLS LAST, product_name NULLS LAST, sales NULLS LAST, quantity NULLS LAST, profit NULLS LAST, discount NULLS LAST, shipping_cost NULLS LAST, category NULLS LAST, sub_category NULLS LAST, city NULLS LAST, state NULLS LAST, country NULLS LAST, region NULLS LAST, segment NULLS LAST, order_priority NULLS LAST, ship_mode NULLS LAST, year NULLS LAST, market NULLS LAST, batch_id NULLS LAST, arrival_time NULLS LAST, customer_group NULLS LAST, event_time NULLS LAST, file_name NULLS LAST) - 1) // 200 + 1 AS BIGINT) AS batch_no
FROM l
