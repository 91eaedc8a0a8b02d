-- uses: future_frame
SELECT *, 0 AS step FROM panel UNION ALL BY NAME SELECT * FROM future_frame
