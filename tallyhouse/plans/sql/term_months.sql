-- Every month in which each of `terms` is active.
SELECT
    sub_id,
    month_start::DATE AS month_start,
    plan_category, country, amount,
    last_day(start_date) = last_day(month_start) AS is_new,
    last_day(end_date) IS NOT DISTINCT FROM last_day(month_start) AS is_churned
FROM terms, range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 MONTH) months(month_start)
WHERE start_date <= last_day(month_start)
    AND month_start <= coalesce(end_date, (SELECT max(greatest(start_date, end_date)) FROM terms))
