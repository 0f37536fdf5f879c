SELECT * FROM peers
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY exported_at DESC) = 1 AND is_connectable
