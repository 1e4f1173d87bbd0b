WITH r AS (
  SELECT DISTINCT file_name, to_json(struct_pack(order_id, order_date, customer_id, customer_name, product_id, product_name, sales, quantity, profit, discount, shipping_cost, category, sub_category, city, state, country, region, segment, order_priority, ship_mode, year, market, batch_id, customer_group, event_time)) AS c
  FROM order_lines
), f AS (
  SELECT file_name, list_sort(list(c)) AS content FROM r GROUP BY 1
), w AS (
  SELECT f.file_name, f.content, l.written_at FROM f JOIN landing_files l USING (file_name)
), ranked AS (
  SELECT *,
         first_value(file_name) OVER (PARTITION BY content ORDER BY written_at, file_name) AS original_file,
         first_value(written_at) OVER (PARTITION BY content ORDER BY written_at, file_name) AS original_written_at
  FROM w
)
SELECT file_name, original_file, written_at, original_written_at,
       (SELECT COUNT(*) FROM order_lines o WHERE o.file_name = ranked.file_name) AS row_count
FROM ranked WHERE file_name <> original_file
