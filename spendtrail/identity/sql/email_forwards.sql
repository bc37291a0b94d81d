-- The changes of address that are the last to name their old address.
SELECT old_email, new_email
FROM (
    SELECT *, unnest([old_email, new_email]) AS named
    FROM email_changes
    WHERE old_email <> '' AND new_email <> '' AND old_email <> new_email
)
QUALIFY row_number() OVER (PARTITION BY named ORDER BY changed_at DESC, change_id DESC) = 1 AND named = old_email
