-- The patterns on an operator's name, and the provider each stands for. The first match wins.
WITH rules(priority, pattern, provider) AS (
    VALUES (1, 'AMAZON', 'Amazon'),
           (2, 'GOOGLE', 'Google'),
           (3, 'ORACLE', 'Oracle'),
           (4, 'MICROSOFT', 'Microsoft'),
           (5, '^CONTABO', 'Contabo'),
           (6, '^HETZNER', 'Hetzner Online GmbH'),
           (7, '^OVH', 'OVH SAS'),
           (8, '^ATT', 'Others'),
           (9, '^COMCAST', 'Others'),
           (10, '^UUNET', 'Others'),
           (11, '^TWC', 'Others'),
           (12, '^ASN', 'Others'),
           (13, 'Telekom', 'Others'),
           (14, 'Free SAS', 'Others')
), operators AS (
    SELECT network, autonomous_system_number AS asn, replace(autonomous_system_organization, ',', '-') AS asn_name,
           regexp_replace(asn_name, '[^[:ascii:]]', '?', 'g') AS ascii_name
    FROM asn_ranges
)
SELECT network, asn, asn_name, coalesce(arg_min(provider, priority), asn_name) AS hosting_provider_name
FROM operators LEFT JOIN rules ON regexp_matches(ascii_name, pattern, 'i')
GROUP BY network, asn, asn_name
