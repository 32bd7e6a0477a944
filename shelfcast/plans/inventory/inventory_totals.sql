-- The totals of the stock snapshot.
-- uses: inventory_snapshot
SELECT count(*) AS row_count, max(inventory_date) AS inventory_date, sum(current_inventory_qty)::BIGINT AS total_qty,
       sum(inventory_value) AS total_value
FROM inventory_snapshot
