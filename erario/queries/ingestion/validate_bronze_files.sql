-- uses: landed_files
SELECT file_path, connector,
    CASE WHEN document IS NULL THEN 'not_json' WHEN records IS NULL THEN 'wrong_shape' ELSE 'valid' END AS verdict,
    coalesce(len(records), 0) AS records
FROM landed_files
