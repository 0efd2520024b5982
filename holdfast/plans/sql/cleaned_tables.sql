-- Tables that the statements share. Times become plain UTC timestamps.
-- Where a statement rounds a ratio, it scales before it divides, so that halves stay exact.
WITH dated_customers AS (
    SELECT *,
        CASE WHEN regexp_full_match(bank_doj, ' *\d{1,2}/\d{1,2}/\d{4} *')
                AND bank_doj NOT LIKE '%0000%'
            THEN try_strptime(trim(bank_doj, ' '), '%d/%m/%Y')::DATE END AS joined
    FROM customerinfo
), customers AS (
    SELECT * EXCLUDE (joined) REPLACE (replace(surname, '?', '') AS surname, joined AS bank_doj),
        CASE WHEN age > 50 THEN '50+' WHEN age > 30 THEN '30-50' WHEN age >= 18 THEN '18-30'
            ELSE 'Unknown' END AS age_bracket
    FROM dated_customers
), credit_bands (credit_position, credit_score_segment, credit_score_range, lowest, highest) AS (
    VALUES (1, 'Excellent', '>= 800 score', 800, 2147483647),
        (2, 'Very good', '740-799 score', 740, 799),
        (3, 'Good', '670-739 score', 670, 739),
        (4, 'Fair', '580-669 score', 580, 669),
        (5, 'Poor', '< 580 score', -2147483648, 579)
), accounts AS (
    SELECT * EXCLUDE (lowest, highest)
        REPLACE (if(exited = 1 AND is_active_member = 1, 0, is_active_member) AS is_active_member)
    FROM churn JOIN credit_bands ON coalesce(credit_score, 0) BETWEEN lowest AND highest
), pairs AS (
    SELECT * FROM customers JOIN accounts USING (customer_id)
), segmented_pairs AS (
    SELECT *,
        CASE WHEN balance BETWEEN 0 AND 50000 THEN 'Very Low'
            WHEN balance BETWEEN 50001 AND 100000 THEN 'Low'
            WHEN balance BETWEEN 100001 AND 150000 THEN 'Medium'
            WHEN balance BETWEEN 150001 AND 200000 THEN 'High'
            ELSE 'Very High' END AS balance_range,
        if(age >= 18 AND age <= 40, 'Adult',
            if(balance >= 41 AND balance <= 60, 'Middle aged', 'Old')) AS life_stage
    FROM pairs
), activity_labels AS (
    SELECT CASE WHEN regexp_full_match(active_id, ' *[+-]?\d+ *')
            THEN try_cast(active_id AS INT) END AS active_id,
        active_category
    FROM activecustomer
    WHERE trim(active_id, ' ') IS DISTINCT FROM ''
), account_feed AS (
    SELECT * EXCLUDE (lowest, highest) REPLACE (
            make_timestamp(epoch_us(changed_at)) AS changed_at,
            make_timestamp(epoch_us(sent_at)) AS sent_at)
    FROM churn_updates JOIN credit_bands ON coalesce(credit_score, 0) BETWEEN lowest AND highest
), account_updates AS (
    SELECT DISTINCT *
        REPLACE (if(exited = 1 AND is_active_member = 1, 0, is_active_member) AS is_active_member)
    FROM account_feed
    WHERE customer_id IS NOT NULL
), customer_updates AS (
    SELECT DISTINCT update_id, make_timestamp(epoch_us(changed_at)) AS changed_at, is_delete,
        customer_id, replace(surname, '?', '') AS surname, age, gender_id, estimated_salary,
        geography_id, bank_doj AS raw_date,
        CASE WHEN regexp_full_match(bank_doj, ' *\d{1,2}/\d{1,2}/\d{4} *')
                AND bank_doj NOT LIKE '%0000%'
            THEN try_strptime(trim(bank_doj, ' '), '%d/%m/%Y')::DATE END AS bank_doj
    FROM customerinfo_updates
)
