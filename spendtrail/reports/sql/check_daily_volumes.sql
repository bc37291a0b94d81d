WITH days AS (SELECT day, count(*) AS line_count FROM ($typed_sales) WHERE day IS NOT NULL GROUP BY day),
calendar AS (SELECT unnest(range(min(day) - 49, DATE '2024-07-01', INTERVAL 1 DAY))::DATE AS day FROM days),
compared AS (
    SELECT day AS order_day, coalesce(line_count, 0) AS line_count,
        list(coalesce(line_count, 0)) OVER earlier AS counts,
        coalesce((day - min(day) FILTER (line_count > 0) OVER earlier) // 7, 0) AS weeks
    FROM calendar LEFT JOIN days USING (day)
    WINDOW earlier AS (PARTITION BY isodow(day) ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
volumes AS (SELECT *, coalesce(list_sort(list_reverse(counts)[1:weeks])[weeks // 2 + 1], 0) AS usual_lines FROM compared)
SELECT order_day, line_count, usual_lines,
    CASE
        WHEN weeks < 3 THEN 'no_history'
        WHEN 2 * abs(sqrt(line_count) - sqrt(usual_lines)) <= 6 THEN 'usual'
        WHEN line_count * 1.5 < usual_lines THEN 'too_few'
        WHEN line_count > usual_lines * 1.5 THEN 'too_many'
        ELSE 'usual'
    END AS verdict
FROM volumes
WHERE line_count + usual_lines > 0
