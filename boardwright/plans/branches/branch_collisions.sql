WITH touches AS ({{contested_folders}})
SELECT a.branch AS branch_a, b.branch AS branch_b, count(*) AS folders, min(a.name) AS first_folder
FROM touches a
JOIN touches b ON a.name = b.name AND a.branch < b.branch
GROUP BY ALL
