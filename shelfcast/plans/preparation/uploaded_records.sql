-- The required fields, in declared order, of each record that has as many fields as its file's complete header.
-- uses: uploaded_files
SELECT file_id, table_name, uploaded_at, [nullif(record[list_position(header, name)], '') FOR name IN required] AS texts
FROM (SELECT * EXCLUDE (records), unnest(records[2:]) AS record FROM uploaded_files WHERE len(lacking) = 0)
WHERE len(record) = len(header)
