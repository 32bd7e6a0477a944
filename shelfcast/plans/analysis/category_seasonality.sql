-- Units per category and month of the year.
-- uses: retail_dataset
SELECT * FROM (SELECT category, 'month_' || month(date) AS month, qty FROM retail_dataset)
PIVOT (sum(qty)::BIGINT FOR month IN ('month_1', 'month_2', 'month_3', 'month_4', 'month_5', 'month_6', 'month_7',
                                      'month_8', 'month_9', 'month_10', 'month_11', 'month_12'))
