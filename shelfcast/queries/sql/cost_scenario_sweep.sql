-- uses: attach_sigma, cost_levels
SELECT scenario.scenario_id, store_id, scenario.alpha, count(*) AS n, count(*) FILTER (units = 0) AS n_zero,
       sum(units) AS order_total, sum(units) * any_value(scenario.unit_cost) AS purchase_cost
FROM (
    SELECT *, round_even(greatest(0, forecast + sigma * scenario.z), 0) AS units
    FROM (
        SELECT *, unnest((SELECT list(cost_levels) FROM cost_levels WHERE scenario_id IS NOT NULL)) AS scenario
        FROM attach_sigma
    )
)
GROUP BY ALL
