SELECT round(10000 * sum(num_of_products) / count(num_of_products)) / 10000
    AS avg_num_product_with_creditcard
FROM accounts
WHERE has_cr_card = 1
