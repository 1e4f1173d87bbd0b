SELECT 1 AS position, 'order_id' AS column_name, COUNT(*) FILTER (WHERE order_id IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 2 AS position, 'order_date' AS column_name, COUNT(*) FILTER (WHERE order_date IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 3 AS position, 'customer_id' AS column_name, COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 4 AS position, 'customer_name' AS column_name, COUNT(*) FILTER (WHERE customer_name IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 5 AS position, 'product_id' AS column_name, COUNT(*) FILTER (WHERE product_id IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 6 AS position, 'product_name' AS column_name, COUNT(*) FILTER (WHERE product_name IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 7 AS position, 'sales' AS column_name, COUNT(*) FILTER (WHERE sales IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 8 AS position, 'quantity' AS column_name, COUNT(*) FILTER (WHERE quantity IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 9 AS position, 'profit' AS column_name, COUNT(*) FILTER (WHERE profit IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 10 AS position, 'discount' AS column_name, COUNT(*) FILTER (WHERE discount IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 11 AS position, 'shipping_cost' AS column_name, COUNT(*) FILTER (WHERE shipping_cost IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 12 AS position, 'category' AS column_name, COUNT(*) FILTER (WHERE category IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 13 AS position, 'sub_category' AS column_name, COUNT(*) FILTER (WHERE sub_category IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 14 AS position, 'city' AS column_name, COUNT(*) FILTER (WHERE city IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 15 AS position, 'state' AS column_name, COUNT(*) FILTER (WHERE state IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 16 AS position, 'country' AS column_name, COUNT(*) FILTER (WHERE country IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 17 AS position, 'region' AS column_name, COUNT(*) FILTER (WHERE region IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 18 AS position, 'segment' AS column_name, COUNT(*) FILTER (WHERE segment IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 19 AS position, 'order_priority' AS column_name, COUNT(*) FILTER (WHERE order_priority IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 20 AS position, 'ship_mode' AS column_name, COUNT(*) FILTER (WHERE ship_mode IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 21 AS position, 'year' AS column_name, COUNT(*) FILTER (WHERE year IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 22 AS position, 'market' AS column_name, COUNT(*) FILTER (WHERE market IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 23 AS position, 'batch_id' AS column_name, COUNT(*) FILTER (WHERE batch_id IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 24 AS position, 'arrival_time' AS column_name, COUNT(*) FILTER (WHERE arrival_time IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 25 AS position, 'customer_group' AS column_name, COUNT(*) FILTER (WHERE customer_group IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 26 AS position, 'event_time' AS column_name, COUNT(*) FILTER (WHERE event_time IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
UNION ALL
SELECT 27 AS position, 'file_name' AS column_name, COUNT(*) FILTER (WHERE file_name IS NULL) AS null_count, COUNT(*) AS row_count FROM order_lines
