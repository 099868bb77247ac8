-- The short form of the decimal column `money`.
'$' || CASE
    WHEN money >= 1000000 THEN CAST(round(money * 0.000001, 1) AS VARCHAR) || 'M'
    WHEN money >= 1000 THEN CAST(round(money * 0.001, 0) AS VARCHAR) || 'K'
    ELSE rtrim(rtrim(CAST(CAST(coalesce(money, 0) AS DECIMAL(30, 2)) AS VARCHAR), '0'), '.')
END
