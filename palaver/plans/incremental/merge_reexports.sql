-- uses: ingest_export_files
WITH numbered AS (
    SELECT m.*, uploaded_at,
           row_number() OVER (PARTITION BY upload_id, date_raw, time_raw, sender, text
                              ORDER BY seq) AS occurrence
    FROM ingest_export_files m JOIN export_files USING (upload_id)
)
SELECT chat_id, date_raw, time_raw, sender, text, occurrence,
       first(upload_id ORDER BY uploaded_at, upload_id) AS first_upload_id,
       first(seq ORDER BY uploaded_at, upload_id) AS first_seq,
       last(upload_id ORDER BY uploaded_at, upload_id) AS last_upload_id,
       count(*) AS n_uploads
FROM numbered GROUP BY ALL
