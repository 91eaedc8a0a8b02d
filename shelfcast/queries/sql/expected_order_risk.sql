-- uses: coming_orders
-- The normal distribution comes from its power series; beyond 8 deviations, demand counts as certain.
WITH days AS (
    SELECT *, (recommended_order_qty - forecast) / sigma AS x, exp(-x * x / 2) / sqrt(2 * pi()) AS density
    FROM coming_orders
), tails AS (
    SELECT *,
           if(abs(x) > 8, (x < 0)::INT,
              0.5 - density * list_sum([x * sqrt(pi()) / 2 * (x * x / 2) ^ k / gamma(k + 1.5) FOR k IN range(120)]))
               AS chance_short
    FROM days
), series AS (
    SELECT store_id, sku_id, count(*) AS n_days, sum(recommended_order_qty) AS ordered,
           sum(sigma * (density - x * chance_short)) AS short,
           sum(sigma * (density + x * (1 - chance_short))) AS left_over
    FROM tails
    GROUP BY ALL
)
SELECT store_id, sku_id, n_days, ordered,
       if(short < 1e-6, 0, short) AS expected_short, if(left_over < 1e-6, 0, left_over) AS expected_leftover,
       5 * expected_short + 0.5 * expected_leftover AS expected_cost
FROM series
