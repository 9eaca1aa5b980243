WITH members AS (
    SELECT server_name, editor_name, count(*) OVER (PARTITION BY server_name) AS editors
    FROM silver_history WHERE server_name IS NOT NULL AND editor_name IS NOT NULL GROUP BY server_name, editor_name
)
SELECT a.server_name AS server_a, b.server_name AS server_b, a.editors AS editors_a, b.editors AS editors_b,
       count(*) AS shared_editors, count(*) / (a.editors + b.editors - count(*)) AS overlap
FROM members a JOIN members b ON a.editor_name = b.editor_name AND a.server_name < b.server_name
GROUP BY 1, 2, 3, 4
