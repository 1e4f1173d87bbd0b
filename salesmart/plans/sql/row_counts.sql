SELECT 'order_lines' AS table_name, COUNT(*) AS row_count FROM order_lines
UNION ALL SELECT 'landing_files', COUNT(*) FROM landing_files
UNION ALL SELECT 'seen_files', COUNT(*) FROM seen_files
UNION ALL SELECT 'loaded_batches', COUNT(*) FROM loaded_batches
UNION ALL SELECT 'known_customers', COUNT(*) FROM known_customers
UNION ALL SELECT 'known_products', COUNT(*) FROM known_products
UNION ALL SELECT 'known_orders', COUNT(*) FROM known_orders
UNION ALL SELECT 'known_locations', COUNT(*) FROM known_locations
