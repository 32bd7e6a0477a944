-- Revenue and units per calendar month.
-- uses: retail_dataset
SELECT year(d.date)::INT AS year, month(d.date)::INT AS month, date_trunc('month', d.date)::DATE AS date,
       sum(revenue) AS revenue, sum(qty)::BIGINT AS qty
FROM retail_dataset d GROUP BY ALL
