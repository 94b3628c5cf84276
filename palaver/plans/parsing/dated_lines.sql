-- Every line with its leading date, if any, read in both orders.
SELECT *,
       regexp_extract(line, '^(\[?)((\d\d?)/(\d\d?)/(\d\d|\d{4})),',
                      ['bracket', 'date', 'a', 'b', 'y']) AS part,
       nullif(if(length(part['y']) = 2, '20' || part['y'], part['y']), '0000') AS year,
       try_cast(year || '-' || part['a'] || '-' || part['b'] AS DATE) AS month_first,
       try_cast(year || '-' || part['b'] || '-' || part['a'] AS DATE) AS day_first
FROM export_lines
