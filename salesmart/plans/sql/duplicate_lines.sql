SELECT order_id, order_date, customer_id, customer_name, product_id, product_name, sales, quantity, profit, discount, shipping_cost, category, sub_category, city, state, country, region, segment, order_priority, ship_mode, year, market, batch_id, arrival_time, customer_group, event_time, file_name, COUNT(*) AS occurrences
FROM order_lines GROUP BY ALL HAVING COUNT(*) > 1
