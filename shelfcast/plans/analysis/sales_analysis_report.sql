-- The figures of all sales charts as one long table.
-- uses: retail_dataset
WITH days AS (
    SELECT date, sum(revenue) AS revenue, sum(qty) AS qty FROM retail_dataset GROUP BY date
), figures (section, label, revenue, qty) AS (
    SELECT 'month', strftime(date, '%Y-%m'), sum(revenue), sum(qty)::DOUBLE FROM retail_dataset GROUP BY 2
    UNION ALL SELECT 'category', category, sum(revenue), sum(qty) FROM retail_dataset GROUP BY 2
    UNION ALL SELECT 'store_type', store_type, sum(revenue), sum(qty) FROM retail_dataset GROUP BY 2
    UNION ALL SELECT 'day_type', if(isodow(date) >= 6, 'Weekend', 'Weekday'), avg(revenue), avg(qty)
              FROM days GROUP BY 2
    UNION ALL SELECT 'promotion', if(has_promo, 'With Promotion', 'No Promotion'), avg(revenue), avg(qty)
              FROM retail_dataset GROUP BY 2
    UNION ALL SELECT 'seasonality', category || '_' || month(date), NULL, sum(qty) FROM retail_dataset GROUP BY 2
    UNION ALL (SELECT 'top_products', product_name, NULL, sum(qty) FROM retail_dataset
               GROUP BY 2 ORDER BY 4 DESC, 2 LIMIT 15)
)
SELECT * FROM figures UNPIVOT (amount FOR measure IN (revenue, qty))
