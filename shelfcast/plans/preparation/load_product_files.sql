-- The typed records of the uploaded product files.
-- uses: uploaded_records
SELECT file_id, texts[1] AS product_id, texts[2] AS product_name, texts[3] AS category,
       try_cast(regexp_extract(texts[4], '^-?\d+(\.\d+)?$') AS DOUBLE) AS unit_price,
       try_cast(regexp_extract(texts[5], '^-?\d+$') AS BIGINT) AS base_demand
FROM uploaded_records WHERE table_name = 'products'
