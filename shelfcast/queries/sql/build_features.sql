-- uses: history_features
SELECT * EXCLUDE (history) FROM history_features WHERE history = 'delivered'
