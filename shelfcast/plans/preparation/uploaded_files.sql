-- Each uploaded file as a list of records, each a list of fields, with the required columns that its header lacks.
WITH lines AS (
    SELECT *, [regexp_replace(line, '\r?\n$', '')
               FOR line IN regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+\n?')
              ] AS lines
    FROM csv_uploads
)
SELECT file_id, file_name, table_name, uploaded_at,
       [[if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1)]
        FOR line IN lines IF line <> ''] AS records,
       CASE table_name
           WHEN 'sales' THEN ['date', 'store_id', 'product_id', 'promotion_id', 'qty', 'revenue']
           WHEN 'products' THEN ['product_id', 'product_name', 'category', 'unit_price', 'base_demand']
           WHEN 'stores' THEN ['store_id', 'store_name', 'store_type', 'demand_multiplier']
           WHEN 'promotions' THEN ['promotion_id', 'promotion_name', 'discount_percent', 'demand_boost',
                                   'start_date', 'end_date']
       END AS required,
       coalesce(records[1], []) AS header,
       [name FOR name IN required IF NOT list_contains(header, name)] AS lacking
FROM lines
