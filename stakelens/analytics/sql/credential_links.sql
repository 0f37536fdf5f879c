-- Both directions of every link between a depositor and a credential.
SELECT unnest([depositor, credential]) AS node, unnest([credential, depositor]) AS neighbour
FROM (
    SELECT DISTINCT depositor, 'credential ' || withdrawal_credential AS credential FROM ${normalize_deposits}
    WHERE depositor IS NOT NULL AND withdrawal_credential <> '0x'
)
