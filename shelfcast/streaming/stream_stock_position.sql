-- Each dated, usable count less the sales after it.
-- uses: usable_stock, retail_dataset
WITH running AS (
    SELECT s.*, d.date, d.qty, sum(d.qty) OVER (PARTITION BY s.store_id, s.product_id ORDER BY d.date) AS sold
    FROM usable_stock s LEFT JOIN retail_dataset d
        ON d.store_id = s.store_id AND d.product_id = s.product_id AND d.date > s.inventory_date
    WHERE s.inventory_date IS NOT NULL
)
SELECT store_id, product_id, inventory_date, current_inventory_qty, coalesce(sum(qty), 0)::BIGINT AS sold_qty,
       current_inventory_qty - sold_qty AS remaining_qty,
       if(current_inventory_qty <= 0, inventory_date, min(date) FILTER (sold >= current_inventory_qty)) AS sold_out_date
FROM running GROUP BY store_id, product_id, inventory_date, current_inventory_qty
