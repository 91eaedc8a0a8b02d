-- uses: forecast_origins, current_models, feature_names
-- Every origin forecast day by day, with each clipped forecast joining the past of the next day.
WITH RECURSIVE plans AS (
    SELECT 'planned' AS kind, store_id, sku_id, date, if(isfinite(price), price, NULL) AS price, on_promo, holiday
    FROM planned_drivers
    QUALIFY plan_id = max(plan_id) OVER (PARTITION BY store_id, sku_id, date)
), days AS MATERIALIZED (
    SELECT kind, store_id, sku_id, cutoff, step, date,
           coalesce(price, last_price) AS price, coalesce(on_promo, 0) AS on_promo, coalesce(holiday, 0) AS holiday
    FROM (
        SELECT *, unnest(generate_series(1, if(kind = 'plain', 60, 14)))::INT AS step, cutoff + step AS date
        FROM forecast_origins
    )
    LEFT JOIN plans USING (kind, store_id, sku_id, date)
), trees AS MATERIALIZED (
    SELECT store_id, sku_id, base_score, tree.*,
           [list_position(names, feature_cols[input + 1]) FOR input IN tree.feature] AS input,
           [scale[input + 1] FOR input IN tree.feature] AS divisor
    FROM (SELECT *, unnest(trees) AS tree, (SELECT names FROM feature_names) AS names FROM current_models)
), paths AS (
    SELECT kind, store_id, sku_id, cutoff, 0 AS step, NULL::DOUBLE AS forecast, past_sales AS s, past_promos AS p
    FROM forecast_origins
    UNION ALL
    SELECT kind, store_id, sku_id, cutoff, step, base_score + sum(value[leaf + 1]),
           list_prepend(greatest(base_score + sum(value[leaf + 1]), 0), any_value(s))[:28],
           list_prepend(any_value(on_promo), any_value(p))[:7]
    FROM (
        SELECT *,
               list_reduce(generate_series(0, len(input) // 2), lambda node, _:
                   CASE WHEN input[node + 1] IS NULL THEN node
                        WHEN coalesce(inputs[input[node + 1]], 0) / divisor[node + 1] < threshold[node + 1]
                            THEN left_child[node + 1]
                        ELSE right_child[node + 1]
                   END) AS leaf
        FROM (
            SELECT *,
                   [isodow(date) - 1, week(date), month(date), year(date), (isodow(date) >= 6)::INT,
                    price, on_promo, holiday, s[1], s[2], s[3], s[7], s[14], s[28]]
                   || flatten([if(list_count(s[:w]) = w, [list_avg(s[:w]), list_stddev_samp(s[:w])], [0, 0])
                               FOR w IN [7, 14, 28]])
                   || [if(list_count(p) = 7, list_avg(p), 0)] AS inputs
            FROM (SELECT * REPLACE (step + 1 AS step) FROM paths) JOIN days USING (kind, store_id, sku_id, cutoff, step)
        )
        JOIN trees USING (store_id, sku_id)
    )
    GROUP BY kind, store_id, sku_id, cutoff, step, base_score
)
SELECT days.*, forecast FROM days JOIN paths USING (kind, store_id, sku_id, cutoff, step)
