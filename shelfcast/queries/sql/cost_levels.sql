-- The service level of every SKU cost entry and scenario, and its z by Newton's method on the normal's power series.
WITH entries AS (
    SELECT *, [if(isfinite(cost), cost, NULL) FOR cost IN [unit_cost, unit_price, holding_cost, stockout_cost]] AS given
    FROM (FROM sku_costs UNION ALL BY NAME FROM cost_scenarios)
), levels AS (
    SELECT *, list_count(given) < 4 AS used_default,
           greatest(coalesce(given[2], 15) - coalesce(given[1], 10), coalesce(given[4], 5)) AS underage_cost,
           underage_cost + coalesce(given[3], 0.5) AS at_stake,
           least(greatest(if(at_stake > 0, underage_cost / at_stake, 0.5), 0.01), 0.99) AS alpha
    FROM entries
)
SELECT *,
       if(abs(alpha - 0.5) <= 1e-12, 0, list_reduce(
           [0::DOUBLE FOR step IN range(12)],
           lambda x, _: x + (alpha - 0.5) * sqrt(2 * pi()) * exp(x * x / 2)
                          - list_sum([x ^ (2 * k + 1) * sqrt(pi()) / 2 ^ (k + 1) / gamma(k + 1.5) FOR k IN range(40)])
       )) AS z
FROM levels
