-- Payment orders in account order, ties by order id, with their position.
SELECT row_number() OVER (ORDER BY account_id, order_id) AS position, *
FROM payment_orders
