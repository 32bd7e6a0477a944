-- The typed records of the uploaded sales files.
-- uses: uploaded_records
SELECT file_id, try_cast(regexp_extract(texts[1], '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
       texts[2] AS store_id, texts[3] AS product_id, texts[4] AS promotion_id,
       try_cast(regexp_extract(texts[5], '^-?\d+$') AS BIGINT) AS qty,
       try_cast(regexp_extract(texts[6], '^-?\d+(\.\d+)?$') AS DOUBLE) AS revenue
FROM uploaded_records WHERE table_name = 'sales'
