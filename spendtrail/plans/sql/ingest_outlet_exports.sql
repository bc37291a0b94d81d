WITH text_lines AS (SELECT * FROM outlet_exports),
lines AS ($csv_lines),
headers AS (
    SELECT file_path, fields AS header
    FROM lines
    WHERE line_no = 1
        AND list_sort(list_filter(fields, lambda name: name IN ('Email', 'Order', 'Date', 'Qty', 'Unit Price')))
            = ['Date', 'Email', 'Order', 'Qty', 'Unit Price']
),
judged AS (
    SELECT *,
        CASE
            WHEN header IS NULL THEN 'bad_header'
            WHEN len(fields) = len(header) THEN 'ok'
            ELSE 'bad_line'
        END AS status,
        CASE WHEN status = 'ok' THEN fields END AS cells,
        left(cells[list_position(header, 'Date')], 10) AS date_text,
        cells[list_position(header, 'Qty')] AS quantity_text,
        cells[list_position(header, 'Unit Price')] AS price_text
    FROM lines LEFT JOIN headers USING (file_path)
    WHERE line_no > 1
)
SELECT file_path, line_no, status,
    cells[list_position(header, 'Email')] AS email,
    cells[list_position(header, 'Order')] AS order_id,
    CASE WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND date_text NOT LIKE '%0000'
        THEN try_strptime(date_text, '%m/%d/%Y')::DATE END AS order_date,
    CASE WHEN regexp_full_match(quantity_text, $number_pattern)
        THEN try_cast(quantity_text AS DECIMAL(12, 3)) END AS quantity,
    CASE WHEN regexp_full_match(price_text, $number_pattern) THEN try_cast(price_text AS DECIMAL(19, 4)) END AS price
FROM judged
