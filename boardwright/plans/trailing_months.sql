-- The twelve months that end with that of the reporting date.
SELECT CAST(DATE '2024-03-01' - to_months(CAST(back AS INTEGER)) AS DATE) AS month
FROM range(12) AS months(back)
