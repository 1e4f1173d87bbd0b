WITH h AS (
  SELECT file_name, list_transform(string_split(header, ','),
                 lambda x: replace(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), '.', '_')) AS names FROM landing_files
), v AS (
  SELECT file_name, CAST(len(names) AS INTEGER) AS n_columns,
         CASE WHEN list_contains(names, 'batch_id') AND list_contains(names, 'arrival_time') THEN 'declared'
              WHEN NOT list_contains(names, 'batch_id') AND NOT list_contains(names, 'arrival_time') THEN 'written'
              ELSE 'other' END AS layout,
         list_filter(['order_id', 'order_date', 'customer_id', 'customer_name', 'product_id', 'product_name', 'sales', 'quantity', 'profit', 'discount', 'shipping_cost', 'category', 'sub_category', 'city', 'state', 'country', 'region', 'segment', 'order_priority', 'ship_mode', 'year', 'market'], lambda c: NOT list_contains(names, c)) AS missing_columns,
         list_distinct(list_filter(names, lambda x: len(list_filter(names, lambda y: y = x)) > 1)) AS duplicate_columns
  FROM h
)
SELECT *, len(missing_columns) = 0 AND len(duplicate_columns) = 0 AS accepted FROM v
