-- Each message of a merged history, as it was read in the first upload that holds it.
-- uses: merge_reexports, ingest_export_files
SELECT m.* EXCLUDE (upload_id)
FROM merge_reexports h
JOIN ingest_export_files m ON m.upload_id = h.first_upload_id AND m.seq = h.first_seq
