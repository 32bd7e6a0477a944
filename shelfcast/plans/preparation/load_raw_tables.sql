-- Whether each uploaded file is loaded, and how many of its records are.
-- uses: uploaded_files
SELECT file_id, table_name, if(len(lacking) = 0, 'loaded', 'rejected') AS status,
       if(len(lacking) = 0, len([1 FOR record IN records[2:] IF len(record) = len(header)]), 0) AS loaded_records,
       if(len(lacking) = 0, len([1 FOR record IN records[2:] IF len(record) <> len(header)]), 0) AS malformed_records
FROM uploaded_files
