WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY exported_at) AS number FROM peers
), presence AS (
    SELECT number, lag(number) OVER of_node AS before, lead(number) OVER of_node AS after
    FROM (SELECT DISTINCT node_id, number FROM numbered WHERE is_connectable)
    WINDOW of_node AS (PARTITION BY node_id ORDER BY number)
)
SELECT exported_at,
       (SELECT count(*) FROM presence WHERE number = export) AS present,
       (SELECT count(*) FROM presence WHERE number = export AND before IS NULL) AS joined,
       (SELECT count(*) FROM presence WHERE number = export AND before = export - 1) AS stayed,
       (SELECT count(*) FROM presence WHERE number = export AND before < export - 1) AS returned,
       (SELECT count(*) FROM presence WHERE number = export - 1 AND after IS DISTINCT FROM export) AS departed
FROM (SELECT DISTINCT exported_at, number AS export FROM numbered)
