WITH surviving_updates AS (
    SELECT *
    FROM customer_updates
    WHERE customer_id IS NOT NULL
    QUALIFY NOT bool_or(is_delete)
        OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC)
), patches AS (
    SELECT customer_id,
        any_value(COLUMNS('^(surname|age|gender_id|estimated_salary|geography_id|bank_doj)$')
            ORDER BY changed_at DESC, update_id DESC)
    FROM surviving_updates
    GROUP BY customer_id
), surviving_rows AS (
    SELECT *
    FROM customers ANTI JOIN (SELECT * FROM customer_updates WHERE is_delete) USING (customer_id)
)
SELECT customer_id, coalesce(p.surname, s.surname) AS surname, coalesce(p.age, s.age) AS age,
    coalesce(p.gender_id, s.gender_id) AS gender_id,
    coalesce(p.estimated_salary, s.estimated_salary) AS estimated_salary,
    coalesce(p.geography_id, s.geography_id) AS geography_id,
    coalesce(p.bank_doj, s.bank_doj) AS bank_doj
FROM surviving_rows s FULL JOIN patches p USING (customer_id)
