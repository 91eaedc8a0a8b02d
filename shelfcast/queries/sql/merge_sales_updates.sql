-- uses: stream_merge_updates
SELECT merged.* EXCLUDE (update_id),
       CASE WHEN update_id IS NULL THEN 'history' WHEN record_id IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM stream_merge_updates AS merged LEFT JOIN panel USING (store_id, sku_id, date)
