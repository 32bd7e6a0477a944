-- Series with fewer than 30 rows, forecast in proportion to the longer series of their category.
-- uses: baseline_forecast, retail_dataset
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY store_id, product_id) AS history_rows FROM retail_dataset
), levels AS (
    SELECT category, date, avg(qty) AS level FROM sized WHERE history_rows >= 30 GROUP BY ALL
), compared AS (
    SELECT store_id, product_id, category, history_rows, avg(qty) AS own_mean,
           sum(qty) FILTER (level IS NOT NULL) / nullif(sum(level), 0) AS peer_ratio
    FROM sized LEFT JOIN levels USING (category, date) WHERE history_rows < 30 GROUP BY ALL
), days AS (
    SELECT *, (SELECT max(date) FROM retail_dataset) + unnest([1, 2, 3, 4, 5, 6, 7]) AS date FROM compared
)
SELECT date, days.store_id, days.product_id, history_rows, count(peers.store_id) AS peer_count, peer_ratio,
       coalesce(peer_ratio * avg(peers.forecast_qty), own_mean) AS forecast_qty
FROM days LEFT JOIN baseline_forecast AS peers USING (category, date)
GROUP BY date, days.store_id, days.product_id, history_rows, peer_ratio, own_mean
