-- Every order line with every product row and category row that it matches.
SELECT d.*, c.category_name
FROM ({{line_amounts}}) d
JOIN products p USING (product_id)
JOIN categories c USING (category_id)
