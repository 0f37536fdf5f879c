WITH first_tables AS (
    SELECT ip, fetched_at, regexp_extract(html, '(?is)<table\b[^>]*>(.*?)</table\s*>', 1) AS markup FROM node_pages
), cells AS (
    SELECT *, [
        [
            trim(regexp_replace(
                regexp_replace(cell, '<[^>]*>', '', 'g')
                    .replace('&nbsp;', ' ').replace('&#39;', '''').replace('&quot;', '"')
                    .replace('&gt;', '>').replace('&lt;', '<').replace('&amp;', '&'),
                '[ \t\n\v\f\r]+', ' ', 'g'), ' ')
            FOR cell IN regexp_extract_all(line, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>', 1)
        ]
        FOR line IN regexp_extract_all(markup, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1)
    ] AS lines
    FROM first_tables
), found AS (
    SELECT *,
           [line[2] FOR line IN lines IF line[1] = 'Client id'] AS ids,
           [line[2] FOR line IN lines IF line[1] = 'Client'] AS names,
           len(ids) > 0 AND len(names) > 0 AND NOT regexp_matches(markup, '(?i)<table\b')
               AND len([line FOR line IN lines IF len(line) <> 2]) = 0 AS hit
    FROM cells
)
SELECT ip, fetched_at, if(hit, nullif(ids[-1], ''), '') AS client_id, if(hit, nullif(names[-1], ''), '') AS client_name
FROM found
