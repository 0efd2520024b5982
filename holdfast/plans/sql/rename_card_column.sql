SELECT (row_number() OVER ())::INT AS position, column_name,
    replace(lower(column_type), 'integer', 'int') AS data_type
FROM (DESCRIBE SELECT * RENAME (has_cr_card AS has_creditcard) FROM churn)
