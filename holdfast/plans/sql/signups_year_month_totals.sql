SELECT *,
    (SELECT count(customer_id) FROM customers WHERE month(bank_doj) IS NOT DISTINCT FROM month)
        AS monthly_total_customer,
    (SELECT count(customer_id) FROM customers WHERE year(bank_doj) IS NOT DISTINCT FROM year)
        AS yearly_total_customer
FROM (SELECT DISTINCT year(bank_doj)::INT AS year, month(bank_doj)::INT AS month FROM customers)
