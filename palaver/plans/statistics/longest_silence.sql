-- uses: daily_runs
WITH gaps AS (
    SELECT *, lag(to_day) OVER (PARTITION BY chat_id, sender ORDER BY from_day) AS since,
           from_day AS until
    FROM daily_runs
)
SELECT chat_id, scope, sender, coalesce(until - since, 1) AS days,
       since AS from_day, if(since IS NULL, NULL, until) AS to_day
FROM gaps
QUALIFY row_number() OVER (PARTITION BY chat_id, sender ORDER BY until - since DESC, until) = 1
