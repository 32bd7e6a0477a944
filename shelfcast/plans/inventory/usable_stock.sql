-- The complete stock rows, identical ones once, of the series that have just one.
SELECT * FROM (
    SELECT DISTINCT * FROM current_inventory
    WHERE store_id <> '' AND product_id <> '' AND current_inventory_qty IS NOT NULL
)
QUALIFY count(*) OVER (PARTITION BY store_id, product_id) = 1
