SELECT DISTINCT * FROM validator_info
