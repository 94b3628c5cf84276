-- uses: dated_lines
SELECT chat_id,
       count(*) FILTER (part.date <> '') AS n_dated,
       count(*) FILTER (part.bracket = '[') > n_dated / 2 AS bracketed,
       count(*) FILTER (length(part.y) = 4) > n_dated / 2 AS long_year,
       count(month_first) AS n_month_first,
       count(day_first) AS n_day_first,
       if(n_day_first > n_month_first, 'DMY', 'MDY') AS date_order
FROM dated_lines GROUP BY chat_id
