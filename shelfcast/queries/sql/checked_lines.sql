-- uses: upload_lines
-- The data lines of usable files and the first lines of all others, each with the first rule it breaks.
WITH named AS (
    SELECT *,
           list_has_all(header, ['date', 'store_id', 'sku_id', 'sales']) AS usable,
           fields[list_position(header, 'date')] AS date,
           fields[list_position(header, 'store_id')] AS store_id,
           fields[list_position(header, 'sku_id')] AS sku_id,
           [fields[list_position(header, name)] FOR name IN ['sales', 'price', 'on_promo', 'holiday']] AS texts
    FROM upload_lines
), typed AS (
    SELECT *,
           [coalesce(lower(text) NOT IN ('', 'na', 'n/a', 'nan', 'null'), false) FOR text IN texts] AS given,
           [if(text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', try_cast(text AS DOUBLE), NULL)
            FOR text IN texts] AS numbers
    FROM named
    WHERE if(usable, line_no > 1 AND raw_line <> '', line_no = 1)
)
SELECT *,
       CASE WHEN NOT usable THEN 'header'
            WHEN len(fields) IS DISTINCT FROM len(header) THEN 'field_count'
            WHEN (date SIMILAR TO '\d{4}-\d\d-\d\d' AND year(try_cast(date AS DATE)) > 0) IS NOT TRUE THEN 'date'
            WHEN store_id = '' THEN 'store_id'
            WHEN sku_id = '' THEN 'sku_id'
            WHEN given[1] AND isfinite(numbers[1]) IS NOT TRUE THEN 'sales'
            WHEN given[2] AND isfinite(numbers[2]) IS NOT TRUE THEN 'price'
            WHEN given[3] AND (numbers[3] IN (0, 1)) IS NOT TRUE THEN 'on_promo'
            WHEN given[4] AND (numbers[4] IN (0, 1)) IS NOT TRUE THEN 'holiday'
       END AS reason
FROM typed
