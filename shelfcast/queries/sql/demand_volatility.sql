-- uses: history_volatility
SELECT * EXCLUDE (history, is_last) FROM history_volatility WHERE history = 'delivered'
