WITH lines AS ($typed_sales),
edits AS (WITH order_lines AS (SELECT * FROM line_edits) SELECT * FROM ($typed_sales))
SELECT edit_id, edits.line_id, edit_kind, lines.line_id IS NOT NULL AS matched, lines.revenue::DOUBLE AS old_revenue,
    if(edit_kind = 'delete', 0, edits.revenue)::DOUBLE AS new_revenue
FROM edits
LEFT JOIN lines ON lines.line_id = edits.line_id
    AND lines.loaded_at BETWEEN edited_at - INTERVAL 30 DAY AND edited_at + INTERVAL 1 DAY
WHERE edit_kind IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY edit_id ORDER BY lines.loaded_at DESC, lines.revenue DESC) = 1
