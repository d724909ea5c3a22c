WITH l AS (SELECT DISTINCT ON (file_name, line_number) file_name, line_number, regexp_replace(line, '\r$', '') AS t
           FROM catalog_lines ORDER BY file_name, line_number),
s AS (SELECT line_number, string_split(t, ',') AS f FROM l WHERE line_number <> 1 AND t <> ''),
n AS (SELECT line_number, len(f) AS nf, [CASE WHEN x = '' THEN NULL ELSE x END FOR x IN f] AS v FROM s),
ok AS (SELECT * FROM n WHERE nf = 11
       AND v[1] IS NOT NULL AND regexp_full_match(v[1], '-?[0-9]+') AND try_cast(v[1] AS BIGINT) IS NOT NULL
       AND (v[2] IS NULL OR (regexp_full_match(v[2], '-?[0-9]+') AND try_cast(v[2] AS BIGINT) IS NOT NULL))
       AND (v[9] IS NULL OR (regexp_full_match(v[9], '-?[0-9]+') AND try_cast(v[9] AS BIGINT) IS NOT NULL))
       AND (v[11] IS NULL OR (regexp_full_match(v[11], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(v[11], '%Y-%m-%d') IS NOT NULL)))
SELECT CAST(v[1] AS BIGINT) AS product_key, CAST(v[2] AS BIGINT) AS product_id, v[3] AS product_number, v[4] AS product_name,
       v[5] AS category_id, v[6] AS category, v[7] AS subcategory, v[8] AS maintenance, CAST(v[9] AS BIGINT) AS cost,
       v[10] AS product_line, CAST(try_strptime(v[11], '%Y-%m-%d') AS DATE) AS start_date, CAST(line_number AS INTEGER) AS line_number
FROM ok ORDER BY line_number
