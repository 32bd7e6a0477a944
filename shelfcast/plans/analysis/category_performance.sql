-- Revenue, units, share and rank per category.
-- uses: retail_dataset
SELECT *, 100 * revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share_percent,
       (row_number() OVER (ORDER BY revenue DESC, category))::INT AS revenue_rank
FROM (SELECT category, sum(revenue) AS revenue, sum(qty)::BIGINT AS qty FROM retail_dataset GROUP BY category)
