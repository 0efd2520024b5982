SELECT 'parse_join_date' AS rule_name, 'customerinfo' AS table_name, count(*) AS rows_in,
    count(joined) AS rows_affected, count(*) AS rows_out
FROM dated_customers
UNION ALL
SELECT 'unreadable_join_date', 'customerinfo', count(*), count(bank_doj) - count(joined), count(*)
FROM dated_customers
UNION ALL
SELECT 'strip_surname_marks', 'customerinfo', count(*),
    count(*) FILTER (contains(surname, '?')), count(*)
FROM customerinfo
UNION ALL
SELECT 'repair_active_flag', 'churn', count(*),
    count(*) FILTER (exited = 1 AND is_active_member = 1), count(*)
FROM churn
UNION ALL
SELECT 'drop_blank_keys', 'activecustomer', count(*),
    count(*) FILTER (trim(active_id, ' ') = ''), (SELECT count(*) FROM activity_labels)
FROM activecustomer
