SELECT DISTINCT customer_id, customer_name, segment FROM order_lines
