WITH log AS ($customer_log),
merged AS ($merge_line_edits),
edited_log AS (WITH order_lines AS (SELECT * FROM merged) SELECT * FROM ($customer_log)),
totals (job, row_count, amount) AS (
    SELECT 'upsert_customer_log_by_load', count(*), sum(lifetime_spend) FROM log
    UNION ALL SELECT 'refresh_log_after_edits', count(*), sum(lifetime_spend) FROM edited_log
    UNION ALL SELECT 'stream_customer_log', count(*), sum(lifetime_spend) FROM log
    UNION ALL SELECT 'stream_land_order_lines', count(*), sum(quantity * price) FROM ($stream_land_order_lines)
    UNION ALL SELECT 'stream_weekly_revenue', count(*), sum(on_time_revenue + late_revenue) FROM ($stream_weekly_revenue)
    UNION ALL SELECT 'stream_horizon_maturity', count(*), sum(spend) FROM ($stream_horizon_maturity)
    UNION ALL SELECT 'stream_buying_spells', count(*), sum(spend) FROM ($stream_buying_spells)
    UNION ALL SELECT 'stream_match_edits_to_lines', count(*), sum(new_revenue) FROM ($stream_match_edits_to_lines)
)
SELECT job, row_count, coalesce(amount, 0)::DOUBLE AS total_amount FROM totals
