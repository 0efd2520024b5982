WITH lines AS (
    SELECT DISTINCT *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){7}') AS well_formed
    FROM customer_extracts
    WHERE line_no <> 1 AND trim(line_text, ', ') <> ''
), split AS (
    SELECT *,
        [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM lines
), typed AS (
    SELECT *,
        try_cast(regexp_extract(f[1], '^-?\d+$') AS BIGINT) AS customer_id,
        replace(f[2], '?', '') AS surname,
        try_cast(regexp_extract(f[3], '^-?\d+$') AS INT) AS age,
        try_cast(regexp_extract(f[4], '^-?\d+$') AS BIGINT) AS gender_id,
        try_cast(regexp_extract(f[5], '^-?\d+(\.\d\d?)?$') AS DECIMAL(18, 2)) AS estimated_salary,
        try_cast(regexp_extract(f[6], '^-?\d+$') AS BIGINT) AS geography_id,
        CASE WHEN regexp_full_match(f[7], ' *\d{1,2}/\d{1,2}/\d{4} *') AND f[7] NOT LIKE '%0000%'
            THEN try_strptime(trim(f[7], ' '), '%d/%m/%Y')::DATE END AS bank_doj
    FROM split
), judged AS (
    SELECT *,
        CASE WHEN NOT well_formed THEN 'bad_shape'
            WHEN list_count([customer_id, age, gender_id, estimated_salary, geography_id])
                < list_count([f[1], f[3], f[4], f[5], f[6]]) THEN 'bad_number'
            WHEN f[7] IS NOT NULL AND bank_doj IS NULL THEN 'bad_date'
            ELSE 'ok' END AS status
    FROM typed
)
SELECT file_name, line_no, status, customer_id, surname, age, gender_id, estimated_salary,
    geography_id, bank_doj
FROM judged
WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_name, line_no, status FROM judged WHERE status <> 'ok'
