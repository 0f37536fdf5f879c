-- A reward of r gwei is 3r/800000 ten-thousandths a year; integer division sends halves away from zero.
SELECT validatorindex, sign(performance31d) * ((abs(performance31d::HUGEINT) * 3 + 400000) // 800000) / 10000 AS apr
FROM validator_performance
