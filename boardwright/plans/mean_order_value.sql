-- revenue / orders, rounded to cents in integers so that halves go away from zero.
CAST(sign(revenue) * ((CAST(abs(revenue) * 10000 AS HUGEINT) + 50 * orders)
                      // (100 * nullif(orders, 0))) AS DOUBLE) / 100
