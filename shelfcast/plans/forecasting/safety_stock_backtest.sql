-- How well stock at four safety rates would have covered the complete past weeks, per category.
-- uses: blend_forecasts, retail_dataset
WITH cases AS (
    SELECT category, sum(qty) AS demand, sum((forecast_qty::DECIMAL(18, 2) * 100)::BIGINT) AS hundredths,
           unnest([0, 15, 30, 50]) AS safety_percent
    FROM blend_forecasts JOIN retail_dataset USING (date, store_id, product_id)
    GROUP BY store_id, product_id, category, origin_date HAVING count(*) = 7
), stocked AS (
    SELECT *, (hundredths * safety_percent + 9999) // 10000 AS safety, (hundredths + 100 * safety + 99) // 100 AS stock
    FROM cases
)
SELECT category, safety_percent, count(*) AS case_count, count(*) FILTER (stock >= demand) AS covered_cases,
       sum(demand)::BIGINT AS demand_qty, sum(greatest(demand - stock, 0))::BIGINT AS short_qty,
       sum(greatest(stock - demand, 0))::BIGINT AS surplus_qty, 1 - short_qty / nullif(demand_qty, 0) AS fill_rate
FROM stocked GROUP BY category, safety_percent
