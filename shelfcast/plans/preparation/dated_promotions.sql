-- The raw promotion rows with their dates, null unless they are real and written exactly yyyy-MM-dd.
SELECT *,
       CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND start_date >= '0001'
            THEN try_cast(start_date AS DATE) END AS promo_start_date,
       CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') AND end_date >= '0001'
            THEN try_cast(end_date AS DATE) END AS promo_end_date
FROM promotion_master
