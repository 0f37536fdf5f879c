SELECT block_number, block_time,
       '0x' || substr(depositor, 3) AS depositor,
       '0x' || substr(validator, 3) AS validator,
       '0x' || substr(withdrawal_credential, 3) AS withdrawal_credential
FROM deposits
