-- The lines of each chat's newest upload that has a header.
-- uses: read_export_files
WITH newest AS (
    SELECT upload_id FROM export_files
    WHERE upload_id IN (SELECT upload_id FROM read_export_files
                        WHERE regexp_matches(line, '^\d\d?/\d\d?/\d\d?,'))
    QUALIFY row_number() OVER (PARTITION BY chat_id ORDER BY uploaded_at DESC, upload_id DESC) = 1
)
SELECT * FROM read_export_files JOIN newest USING (upload_id)
