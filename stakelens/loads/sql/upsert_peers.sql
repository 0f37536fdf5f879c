SELECT * EXCLUDE (updated_second, exported_at) FROM ${flat_documents}
WHERE is_connectable = 'Y'
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY updated_second DESC NULLS LAST, exported_at DESC) = 1
