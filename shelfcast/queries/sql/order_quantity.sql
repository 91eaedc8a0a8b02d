-- uses: stream_order_recommendations
SELECT * EXCLUDE (forecast_id, issued_on) FROM stream_order_recommendations
