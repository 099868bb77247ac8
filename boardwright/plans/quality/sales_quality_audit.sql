WITH judged AS (
    SELECT 'sales_orders' AS table_name, MAP {
        'null_id': order_id IS NULL,
        'repeated_id': count(order_id) OVER (PARTITION BY order_id) > 1,
        'null_date': order_date IS NULL,
        'null_country': ship_country IS NULL,
        'no_lines': (order_id IN (SELECT order_id FROM order_details)) IS NOT TRUE
    } AS broken
    FROM sales_orders
    UNION ALL
    SELECT 'order_details', MAP {
        'no_order': (order_id IN (SELECT order_id FROM sales_orders)) IS NOT TRUE,
        'no_product': (product_id IN (SELECT product_id FROM products)) IS NOT TRUE,
        'null_factor': unit_price IS NULL OR quantity IS NULL OR discount IS NULL,
        'negative_factor': unit_price < 0 OR quantity < 0,
        'discount_range': discount NOT BETWEEN 0 AND 1
    }
    FROM order_details
    UNION ALL
    SELECT 'products', MAP {
        'null_id': product_id IS NULL,
        'repeated_id': count(product_id) OVER (PARTITION BY product_id) > 1,
        'no_category': (category_id IN (SELECT category_id FROM categories)) IS NOT TRUE
    }
    FROM products
    UNION ALL
    SELECT 'categories', MAP {
        'null_id': category_id IS NULL,
        'repeated_id': count(category_id) OVER (PARTITION BY category_id) > 1
    }
    FROM categories
),
rules AS (
    SELECT table_name, unnest(names) AS rule
    FROM (VALUES
        ('sales_orders', ['null_id', 'repeated_id', 'null_date', 'null_country', 'no_lines']),
        ('order_details',
         ['no_order', 'no_product', 'null_factor', 'negative_factor', 'discount_range']),
        ('products', ['null_id', 'repeated_id', 'no_category']),
        ('categories', ['null_id', 'repeated_id'])
    ) AS tables(table_name, names)
)
SELECT table_name, rule, count(*) FILTER (broken[rule]) AS failed, count(broken) AS checked
FROM rules
LEFT JOIN judged USING (table_name)
GROUP BY ALL
