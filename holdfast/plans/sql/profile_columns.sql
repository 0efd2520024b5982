WITH cells AS (
    SELECT 'customerinfo' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customerinfo)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'churn', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM churn)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'customerinfo' AS table_name, column_name, column_type FROM (DESCRIBE customerinfo)
    UNION ALL
    SELECT 'churn', column_name, column_type FROM (DESCRIBE churn)
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
    count(cells.column_name) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
    min(if(column_type = 'VARCHAR', length(value), try_cast(value AS DOUBLE))) AS min_value,
    max(if(column_type = 'VARCHAR', length(value), try_cast(value AS DOUBLE))) AS max_value
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
