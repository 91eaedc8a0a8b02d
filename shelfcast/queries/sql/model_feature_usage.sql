-- uses: model_nodes
SELECT feature, count(*) AS n_models_listing, count(*) FILTER (splits > 0) AS n_models_using,
       sum(splits)::BIGINT AS n_splits, sum(root_splits)::BIGINT AS n_root_splits, avg(share) AS mean_share
FROM (
    SELECT feature, count(node) AS splits, count(*) FILTER (node = 0) AS root_splits,
           count(node) / greatest(sum(count(node)) OVER (PARTITION BY model_id), 1) AS share
    FROM (SELECT model_id, unnest(feature_cols) AS feature FROM current_models)
    LEFT JOIN model_nodes USING (model_id, feature)
    GROUP BY model_id, feature
)
GROUP BY feature
