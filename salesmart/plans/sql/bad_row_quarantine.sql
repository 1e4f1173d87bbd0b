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
, a AS (
  SELECT file_name, len(missing_columns) = 0 AND len(duplicate_columns) = 0 AS accepted FROM v
), t AS (
  SELECT l.file_name,
         CASE WHEN NOT COALESCE(a.accepted, TRUE) THEN 'rejected_file'
              WHEN order_id IS NULL THEN 'null_order_id'
              WHEN customer_id IS NULL THEN 'null_customer_id'
              WHEN product_id IS NULL THEN 'null_product_id'
              WHEN CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END IS NULL THEN 'bad_order_date'
              WHEN sales IS NULL OR quantity IS NULL OR profit IS NULL OR discount IS NULL
                   OR shipping_cost IS NULL THEN 'null_measure'
              ELSE 'ok' END AS reason
  FROM order_lines l LEFT JOIN a ON l.file_name = a.file_name
)
SELECT file_name, reason, COUNT(*) AS row_count FROM t GROUP BY 1, 2
