SELECT * FROM (VALUES
  (1, 'order_id', 'string', TRUE),
  (2, 'order_date', 'date', TRUE),
  (3, 'customer_id', 'string', TRUE),
  (4, 'customer_name', 'string', TRUE),
  (5, 'product_id', 'string', TRUE),
  (6, 'product_name', 'string', TRUE),
  (7, 'sales', 'double', TRUE),
  (8, 'quantity', 'int', TRUE),
  (9, 'profit', 'double', TRUE),
  (10, 'discount', 'double', TRUE),
  (11, 'shipping_cost', 'double', TRUE),
  (12, 'category', 'string', TRUE),
  (13, 'sub_category', 'string', TRUE),
  (14, 'city', 'string', TRUE),
  (15, 'state', 'string', TRUE),
  (16, 'country', 'string', TRUE),
  (17, 'region', 'string', TRUE),
  (18, 'segment', 'string', TRUE),
  (19, 'order_priority', 'string', TRUE),
  (20, 'ship_mode', 'string', TRUE),
  (21, 'year', 'int', TRUE),
  (22, 'market', 'string', TRUE),
  (23, 'batch_id', 'bigint', TRUE),
  (24, 'arrival_time', 'timestamp', TRUE),
  (25, 'customer_group', 'string', TRUE),
  (26, 'event_time', 'string', TRUE),
  (27, 'file_name', 'string', TRUE)
) AS t(position, column_name, data_type, nullable)
