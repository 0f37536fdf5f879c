SELECT flat.* EXCLUDE (updated_second, exported_at)
FROM ${flat_documents} flat JOIN ${peer_load_metrics} runs USING (exported_at)
WHERE exported_at = (SELECT max(exported_at) FROM peers) AND is_connectable = 'Y' AND updated_second > cursor_before
