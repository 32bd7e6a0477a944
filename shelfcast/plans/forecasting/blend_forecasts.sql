-- Seven days of the training-free forecast from the dataset's last date and from each of the 12 weeks before it.
-- uses: retail_dataset
WITH RECURSIVE origins AS (
    SELECT weeks_back, (SELECT max(date) FROM retail_dataset) - 7 * weeks_back::INT AS origin_date
    FROM range(13) weeks (weeks_back)
), steps AS (
    SELECT store_id, product_id, weeks_back, origin_date, 0 AS horizon_day,
           list(qty::DOUBLE ORDER BY date)[-14:] AS history
    FROM retail_dataset JOIN origins ON date <= origin_date
    GROUP BY store_id, product_id, weeks_back, origin_date HAVING count(*) >= 30
    UNION ALL
    SELECT store_id, product_id, weeks_back, origin_date, horizon_day + 1,
           history || [round_even((0.5 * history[-1] + 0.25 * history[-7] + 0.25 * history[-14]) * 100, 0) / 100]
    FROM steps WHERE horizon_day < 7
)
SELECT store_id, product_id, weeks_back, origin_date, horizon_day, origin_date + horizon_day AS date,
       history[-1] AS forecast_qty
FROM steps WHERE horizon_day > 0
