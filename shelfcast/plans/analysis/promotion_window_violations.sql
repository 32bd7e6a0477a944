-- Promoted rows that are dated outside their promotion.
-- uses: retail_dataset
SELECT date, store_id, product_id, promotion_id, qty, if(date < promo_start_date, 'early', 'late') AS timing,
       least(abs(date - promo_start_date), abs(date - promo_end_date))::INT AS days_outside,
       qty * unit_price * discount_percent / 100 AS discount_given
FROM retail_dataset WHERE has_promo AND (date < promo_start_date OR date > promo_end_date)
