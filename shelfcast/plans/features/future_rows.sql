-- The seven days after the dataset's last date for every series, without a promotion.
-- uses: retail_dataset
WITH series AS (
    SELECT DISTINCT store_id, product_id, store_name, store_type, demand_multiplier, product_name, category,
           unit_price, base_demand
    FROM retail_dataset
), days AS (
    SELECT (SELECT max(date) FROM retail_dataset) + unnest([1, 2, 3, 4, 5, 6, 7]) AS date, * FROM series
)
SELECT *, 'PROMO00' AS promotion_id, 'No Promotion' AS promotion_name, 0::DOUBLE AS discount_percent,
       0::DOUBLE AS demand_boost, date AS promo_start_date, date AS promo_end_date, false AS has_promo,
       unit_price AS net_unit_price, year(date)::INT AS year, month(date)::INT AS month, quarter(date)::INT AS quarter,
       week(date)::INT AS week_of_year, (isodow(date) - 1)::INT AS day_of_week, day(date)::INT AS day_of_month,
       isodow(date) >= 6 AS is_weekend, 0 AS promo_days_since_start, 0 AS promo_days_until_end,
       false AS is_promo_start_day, false AS is_promo_end_day, category || '_' || month(date) AS category_month,
       store_type || '_' || category AS store_type_category, 'no_promo_' || category AS promo_category
FROM days
