-- What a reader of the gold views sees of each sale.
SELECT order_number, order_date, sales_amount, quantity, customer_id, country, gender, product_number, category,
    product_line
FROM $wide_sales
