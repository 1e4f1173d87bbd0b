SELECT order_id, customer_id, product_id, city, state, country,
       CAST(strftime(CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END, '%Y%m%d') AS INTEGER) AS date_key,
       sales AS sales_amount, quantity, profit AS profit_amount, discount AS discount_rate,
       shipping_cost, batch_id,
       CASE WHEN arrival_time IS NULL THEN CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(event_time AS TIMESTAMP) END
            ELSE CASE WHEN regexp_full_match(arrival_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(arrival_time AS TIMESTAMP) END END AS arrival_time
FROM order_lines
WHERE batch_id IS NULL OR batch_id NOT IN (
  SELECT batch_id FROM loaded_batches WHERE table_name = 'FACT_SALES' AND batch_id IS NOT NULL)
