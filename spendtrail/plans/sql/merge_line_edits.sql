WITH winners AS ($winning_edits)
SELECT line_id, order_id, email, order_date, quantity, price, sku, NULL::BIGINT AS edit_id
FROM order_lines
WHERE line_id NOT IN (SELECT line_id FROM winners)
UNION ALL
SELECT line_id, order_id, email, order_date, quantity, price, sku, edit_id FROM winners WHERE edit_kind = 'upsert'
