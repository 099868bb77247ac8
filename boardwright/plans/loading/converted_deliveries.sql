-- Each delivered row once, with its keys as integers and flags for those that are unusable.
SELECT *, order_id IS NOT NULL AND keys[1] IS NULL AS bad_order,
       product_id IS NOT NULL AND keys[2] IS NULL AS bad_product,
       CAST(unit_price AS DECIMAL(28, 2)) * quantity * (1 - discount) AS amount
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)? *')
             THEN TRY_CAST(TRY_CAST(trim(text) AS DECIMAL(38, 0)) AS BIGINT) END
        FOR text IN [order_id, product_id]
    ] AS keys
    FROM (SELECT *, count(*) AS copies FROM staged_details GROUP BY ALL)
)
