-- Every order line with its exact discounted amount.
SELECT *, CAST(unit_price AS DECIMAL(28, 2)) * quantity * (1 - discount) AS amount
FROM order_details
