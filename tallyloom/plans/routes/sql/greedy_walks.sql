SELECT file_name, origin, (len(visited) - 1)::INT AS step_no, visited[-1] AS town, km_so_far FROM ${walk_prefixes}
