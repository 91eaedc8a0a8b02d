-- uses: export_sorted_panel
SELECT * EXCLUDE (position) FROM export_sorted_panel WHERE position <= 5
