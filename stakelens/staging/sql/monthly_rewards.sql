SELECT validatorindex, max(performance31d) AS reward FROM validator_performance
WHERE performance31d IS NOT NULL
GROUP BY validatorindex
