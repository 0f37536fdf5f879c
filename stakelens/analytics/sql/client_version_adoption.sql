WITH sightings AS (
    SELECT DISTINCT node_id, exported_at, user_agent.name AS client, user_agent.version AS version FROM peers
    WHERE is_connectable AND user_agent.name IS NOT NULL
), releases AS (
    SELECT *, CASE WHEN regexp_full_match(version, 'v?[0-9]{1,9}(\.[0-9]{1,9}){2}')
                   THEN regexp_extract_all(version, '[0-9]+')::INTEGER[] END AS release
    FROM sightings
)
SELECT exported_at, client, count(*) AS nodes, array_to_string(newest, '.') AS newest_version,
       count(*) FILTER (release = newest) AS on_newest, count(*) - count(release) AS unreadable,
       on_newest / nodes AS newest_share
FROM (SELECT *, max(release) OVER (PARTITION BY client ORDER BY exported_at) AS newest FROM releases)
GROUP BY exported_at, client, newest
