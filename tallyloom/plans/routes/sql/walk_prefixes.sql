-- Every start of every nearest-town walk, with the towns visited so far.
WITH RECURSIVE edges AS MATERIALIZED ${distance_edges},
walk(file_name, origin, visited, km_so_far) AS (
    SELECT file_name, town, [town], 0::BIGINT FROM (SELECT DISTINCT file_name, unnest([src, dst]) AS town FROM edges)
    UNION ALL
    SELECT walk.file_name, origin, list_append(visited, dst), km_so_far + km
    FROM walk JOIN edges ON edges.file_name = walk.file_name AND src = visited[-1]
    WHERE NOT list_contains(visited, dst)
    QUALIFY row_number() OVER (PARTITION BY walk.file_name, origin ORDER BY km, dst_order) = 1
)
SELECT * FROM walk
