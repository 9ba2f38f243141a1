-- uses: landed_files
-- One row per record of a valid bronze file.
SELECT file_path, connector, generate_subscripts(records, 1)::integer AS posicao, unnest(records) AS record
FROM landed_files
