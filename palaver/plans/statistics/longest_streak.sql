-- uses: daily_runs
SELECT chat_id, scope, sender, days, from_day, to_day
FROM daily_runs
QUALIFY row_number() OVER (PARTITION BY chat_id, sender ORDER BY days DESC, from_day) = 1
