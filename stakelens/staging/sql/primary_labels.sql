SELECT depositor, min(label) AS label FROM depositor_labels
WHERE depositor IS NOT NULL AND label IS NOT NULL
GROUP BY depositor
