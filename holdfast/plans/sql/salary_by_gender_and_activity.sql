WITH totals AS (
    SELECT gender_id, is_active_member, (sum(estimated_salary) * 100)::HUGEINT AS cents,
        nullif(count(estimated_salary), 0) AS known
    FROM pairs
    GROUP BY ALL
)
SELECT gender_category AS gender,
    string_agg(sign(cents) * ((abs(cents) + 50 * known) // (100 * known)), ' , '
        ORDER BY is_active_member DESC NULLS LAST, gender_id) AS avg_salary_active_inactive
FROM totals JOIN gender USING (gender_id)
GROUP BY ALL
