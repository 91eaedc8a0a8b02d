-- uses: stream_merge_updates
-- The panel as delivered, and as it is after the updates.
SELECT 'delivered' AS history, * EXCLUDE (record_id) FROM panel
UNION ALL
SELECT 'merged', * EXCLUDE (update_id) FROM stream_merge_updates
