-- uses: forecast_pairs
SELECT lead_days, count(*) AS n,
       count(*) FILTER (abs(score) <= 1) AS n_within_1, count(*) FILTER (abs(score) <= 2) AS n_within_2,
       count(*) FILTER (score > 2) AS n_above, count(*) FILTER (score < -2) AS n_below
FROM (SELECT lead_days, round(error / sigma, 9) AS score FROM forecast_pairs)
GROUP BY ALL
