-- Growth factors of the months in which both stored series have a positive one.
{{stored}},
{{days}},
factors AS (
    SELECT p.market_id, first_day, month, month_no, count(*) AS day_count,
        product(1 + mean_rate / 100) AS interest_factor, 1 + inflation / 100 AS inflation_factor
    FROM prices p JOIN days d ON d.market_id = p.market_id AND date_trunc('month', obs_date) = first_day
    WHERE mean_rate > -100 AND inflation > -100 GROUP BY ALL
)
