-- uses: posts
WITH members AS (
    SELECT DISTINCT chat_id, sender_id, date_trunc('month', sent_at)::DATE AS month,
           date_trunc('month', min(sent_at) OVER (PARTITION BY chat_id, sender_id))::DATE AS cohort
    FROM posts
), active AS (
    SELECT cohort, datediff('month', cohort, month)::INT AS month_no, count(*) AS n_active
    FROM members GROUP BY ALL
)
SELECT *, first(n_active) OVER (PARTITION BY cohort ORDER BY month_no) AS cohort_size,
       n_active / cohort_size AS retention
FROM active
