WITH {{stored}}
SELECT l.market_id, (l.month_no - p.month_no)::INT AS lag_months, count(*)::INT AS pair_count,
    CASE WHEN count(DISTINCT l.interest_8) > 1 AND count(DISTINCT p.inflation) > 1
        THEN corr(l.interest_8, p.inflation) END AS correlation
FROM levels l JOIN prices p ON p.market_id = l.market_id AND abs(l.month_no - p.month_no) <= 12
WHERE l.interest IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 12
