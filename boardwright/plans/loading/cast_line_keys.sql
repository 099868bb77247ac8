SELECT row_id, keys[1] AS order_id, keys[2] AS product_id,
       CASE WHEN bad_order AND bad_product THEN 'both'
            WHEN bad_order THEN 'order_id'
            WHEN bad_product THEN 'product_id' END AS error
FROM ({{converted_deliveries}})
