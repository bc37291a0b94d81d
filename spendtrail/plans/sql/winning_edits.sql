SELECT *
FROM line_edits
WHERE edit_kind IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY edited_at DESC, edit_id DESC) = 1
