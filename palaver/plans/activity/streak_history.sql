-- uses: daily_runs
SELECT *,
       days > coalesce(max(days) OVER (PARTITION BY chat_id, sender ORDER BY from_day
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                       0) AS is_record,
       to_day = max(to_day) OVER (PARTITION BY chat_id) AS is_current
FROM daily_runs
