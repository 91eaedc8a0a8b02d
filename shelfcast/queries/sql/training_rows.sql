-- uses: complete_rows
SELECT *, recency <= 28 AS is_test FROM complete_rows WHERE n_complete > 58
