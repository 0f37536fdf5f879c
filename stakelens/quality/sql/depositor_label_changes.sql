WITH fresh AS (
    SELECT depositor, min(label) AS new_label FROM ${replaced_depositor_labels} GROUP BY depositor
)
SELECT depositor, label AS old_label, new_label,
       CASE WHEN label IS NULL THEN 'added' WHEN new_label IS NULL THEN 'removed' ELSE 'relabelled' END AS change
FROM ${primary_labels} FULL JOIN fresh USING (depositor)
WHERE depositor IS NOT NULL AND label IS DISTINCT FROM new_label
