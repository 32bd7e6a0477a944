-- Whether each distinct master row can be used.
-- uses: checked_masters
SELECT table_name, master_id, status, copies FROM checked_masters
