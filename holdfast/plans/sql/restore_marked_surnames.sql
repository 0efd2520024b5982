WITH surnames AS (
    SELECT surname, count(*) AS row_count FROM customerinfo GROUP BY ALL
), patterns AS (
    SELECT *, replace(regexp_replace(surname, '[%_!]', '!\0', 'g'), '?', '_') AS pattern
    FROM surnames
    WHERE contains(surname, '?')
)
SELECT patterns.surname, patterns.row_count, count(intact.surname) AS candidate_count,
    first(intact.surname ORDER BY intact.row_count DESC, intact.surname) AS best_match
FROM patterns LEFT JOIN (SELECT * FROM surnames WHERE NOT contains(surname, '?')) AS intact
    ON length(intact.surname) = length(patterns.surname) AND intact.surname LIKE pattern ESCAPE '!'
GROUP BY ALL
