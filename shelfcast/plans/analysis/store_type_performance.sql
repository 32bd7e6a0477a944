-- Revenue, units and rank per store type.
-- uses: retail_dataset
SELECT *, (row_number() OVER (ORDER BY revenue DESC, store_type))::INT AS revenue_rank
FROM (SELECT store_type, sum(revenue) AS revenue, sum(qty)::BIGINT AS qty FROM retail_dataset GROUP BY store_type)
