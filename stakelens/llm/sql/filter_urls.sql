WITH parts AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
sites(verdict, site, folder) AS (
    VALUES
        ('allow', 'org', '/'),
        ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'),
        ('block', 'com', '/de/')
),
words AS (
    SELECT unnest([
        'bets', 'betting', 'casino', 'jackpot', 'poker', 'roulette',
        'adult', 'escort', 'porn', 'xxx',
        'cialis', 'pills', 'viagra',
        'ads', 'adserver', 'popunder', 'spam', 'warez'
    ]) AS word
),
matched AS (
    SELECT
        *,
        (
            SELECT max_by({'rule': site || folder, 'verdict': verdict}, length(site || folder)) FROM sites
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, folder)
        ) AS best,
        (
            SELECT max({'length': length(word), 'word': word}).word FROM words
            WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)
        ) AS blocked_word
    FROM parts
)
SELECT
    page_id,
    host,
    path,
    best.rule AS rule,
    coalesce(best.verdict, if(blocked_word IS NULL, 'allow', 'block')) AS verdict,
    if(best IS NULL, '*^' || blocked_word || '^* *', NULL) AS pattern
FROM matched
