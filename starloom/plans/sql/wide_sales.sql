-- Every fact row with all columns of its product and its customer.
FROM $silver_sales AS sales (
    order_number, sold_product, buyer, order_date, ship_date, due_date, sales_amount, quantity, price
)
LEFT JOIN $dim_products ON product_number = sold_product
LEFT JOIN $dim_customers ON customer_id = buyer
