-- The required columns that each uploaded file lacks.
-- uses: uploaded_files
SELECT file_id, file_name, table_name, unnest(lacking) AS missing_column FROM uploaded_files
