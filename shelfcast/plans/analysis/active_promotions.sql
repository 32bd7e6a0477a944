-- The usable promotions that enclose each day of the sales period, with what they sold on it.
-- uses: retail_dataset, checked_masters
WITH days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day FROM retail_dataset
)
SELECT day AS date, m.promotion_id, m.promotion_name, m.discount_percent, count(d.qty) AS series_count,
       coalesce(sum(d.qty), 0)::BIGINT AS qty
FROM days
JOIN checked_masters m ON m.status = 'usable' AND day BETWEEN m.promo_start_date AND m.promo_end_date
LEFT JOIN retail_dataset d ON d.date = day AND d.promotion_id = m.promotion_id
GROUP BY ALL
