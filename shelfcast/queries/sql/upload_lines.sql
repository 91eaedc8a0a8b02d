-- Every line of every upload with its fields, which are null if its quoting is broken, and its file's header.
WITH files AS (
    SELECT upload_id, regexp_split_to_array(regexp_replace(coalesce(content, ''), '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM sales_uploads
), lines AS (
    SELECT upload_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS raw_line FROM files
), pieces AS (
    SELECT *, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS written FROM lines
), split AS (
    SELECT upload_id, line_no, raw_line,
           CASE WHEN raw_line <> '' AND array_to_string(written, ',') = raw_line
                THEN [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) FOR field IN written]
           END AS fields
    FROM pieces
)
SELECT *, coalesce(first(fields) OVER (PARTITION BY upload_id ORDER BY line_no), []) AS header FROM split
