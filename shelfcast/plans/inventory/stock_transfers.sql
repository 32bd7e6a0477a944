-- Surpluses and needs of each product, each laid end to end from the greatest, and where they overlap.
-- uses: baseline_order_plan
WITH parties AS (
    SELECT product_id, store_id, stock_status, unit_price, abs(current_inventory_qty - recommended_stock_qty) AS units,
           sum(units) OVER (PARTITION BY product_id, stock_status ORDER BY units DESC, store_id)::BIGINT AS until
    FROM baseline_order_plan
), moves AS (
    SELECT product_id, giver.store_id AS from_store_id, taker.store_id AS to_store_id, taker.unit_price, taker.units,
           least(giver.until, taker.until) - greatest(giver.until - giver.units, taker.until - taker.units) AS moved
    FROM parties AS giver JOIN parties AS taker USING (product_id)
    WHERE giver.stock_status = 'Overstock Risk' AND taker.stock_status = 'Need Order' AND moved > 0
)
SELECT product_id, from_store_id, to_store_id, moved AS transfer_qty, moved * unit_price AS transfer_value,
       units - sum(moved) OVER (PARTITION BY product_id, to_store_id)::BIGINT AS remaining_order_qty
FROM moves
