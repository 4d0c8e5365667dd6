WITH RECURSIVE edges AS MATERIALIZED ${distance_edges},
shortest(file_name, origin, destination, shortest_km) USING KEY (file_name, origin, destination) AS (
    SELECT file_name, src, dst, km FROM edges
    UNION ALL
    SELECT last.file_name, last.origin, dst, min(last.shortest_km + km)
    FROM shortest AS last
    JOIN edges ON edges.file_name = last.file_name AND src = last.destination AND dst <> last.origin
    LEFT JOIN recurring.shortest AS known
        ON known.file_name = last.file_name AND known.origin = last.origin AND known.destination = dst
    WHERE known.shortest_km IS NULL OR last.shortest_km + km < known.shortest_km
    GROUP BY ALL
)
SELECT s.*, km_so_far AS greedy_km, km_so_far - shortest_km AS detour_km
FROM shortest AS s
LEFT JOIN ${greedy_walks} AS w ON w.file_name = s.file_name AND w.origin = s.origin AND w.town = s.destination
