-- uses: recursive_forecast
SELECT * EXCLUDE (step) FROM recursive_forecast WHERE step <= 14
