-- Each delivered row, with its fields sorted by their JSON type into maps from name to text.
WITH objects AS (
    SELECT response_id, feed, run_at, generate_subscripts(items, 1)::INTEGER - 1 AS position, unnest(items) AS item
    FROM ${response_lists}
), fields AS (
    SELECT *, json_keys(item) AS names FROM objects WHERE json_type(item) = 'OBJECT'
)
SELECT response_id, feed, run_at, position,
       map_from_entries([(k, item ->> k) FOR k IN names IF json_type(item -> k) = 'VARCHAR']) AS texts,
       map_from_entries([(k, item ->> k) FOR k IN names IF json_type(item -> k) = 'BOOLEAN']) AS flags,
       map_from_entries([(k, item ->> k) FOR k IN names IF json_type(item -> k) LIKE '%BIGINT']) AS integers,
       map_from_entries([(k, item ->> k) FOR k IN names IF json_type(item -> k) = 'DOUBLE']) AS fractions
FROM fields
