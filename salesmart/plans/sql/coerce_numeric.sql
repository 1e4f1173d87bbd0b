SELECT order_id, order_date, customer_id, customer_name, product_id, product_name,
       CASE WHEN sales IS NULL OR isnan(sales) THEN 0.0 ELSE sales END AS sales,
       COALESCE(quantity, 0) AS quantity,
       CASE WHEN profit IS NULL OR isnan(profit) THEN 0.0 ELSE profit END AS profit,
       CASE WHEN discount IS NULL OR isnan(discount) THEN 0.0 ELSE discount END AS discount,
       CASE WHEN shipping_cost IS NULL OR isnan(shipping_cost) THEN 0.0 ELSE shipping_cost END AS shipping_cost,
       category, sub_category, city, state, country, region, segment, order_priority, ship_mode,
       year, market, batch_id, arrival_time, customer_group, event_time, file_name
FROM order_lines
