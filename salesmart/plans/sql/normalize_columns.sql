WITH s AS (
  SELECT file_name, string_split(header, ',') AS raw,
         list_transform(string_split(header, ','),
                        lambda x: replace(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), '.', '_')) AS names
  FROM landing_files
), e AS (
  SELECT file_name, raw, names, generate_subscripts(raw, 1) AS i FROM s
)
SELECT file_name, CAST(i AS INTEGER) AS position, raw[i] AS source_name, names[i] AS column_name,
       len(list_filter(names, lambda y: y = names[i])) > 1 AS clash
FROM e
