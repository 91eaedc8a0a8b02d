-- uses: issued_forecasts, demand_volatility
-- Issued forecasts beside the sales of their day and the sigma known on the day of issue.
SELECT pair.*, coalesce(known.sigma, 3) AS sigma
FROM (
    SELECT issued_forecasts.*, sales, sales - forecast AS error
    FROM issued_forecasts JOIN panel USING (store_id, sku_id, date)
    WHERE sales IS NOT NULL
) AS pair
ASOF LEFT JOIN demand_volatility AS known
    ON pair.store_id = known.store_id AND pair.sku_id = known.sku_id AND pair.issued_on >= known.date
