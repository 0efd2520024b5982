WITH RECURSIVE entries AS (
    SELECT *,
        translate(trim(surname, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS name
    FROM customers
), links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM entries a JOIN entries b USING (name, age)
    WHERE name <> '' AND a.customer_id <> b.customer_id
        AND if(a.geography_id = b.geography_id, 1, 0) + if(a.bank_doj = b.bank_doj, 1, 0)
            + if(a.estimated_salary = b.estimated_salary, 1, 0) >= 2
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.customer_id, links.other
    FROM reached JOIN links ON reached.other = links.customer_id
)
SELECT customer_id, min(other) AS person_id, count(*) AS group_size FROM reached GROUP BY ALL
