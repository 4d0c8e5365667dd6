SELECT paid_year, cells[1] AS m01, cells[2] AS m02, cells[3] AS m03, cells[4] AS m04, cells[5] AS m05,
       cells[6] AS m06, cells[7] AS m07, cells[8] AS m08, cells[9] AS m09, cells[10] AS m10, cells[11] AS m11,
       cells[12] AS m12
FROM (SELECT paid_year, map_from_entries(list((month_no, revenue))) AS cells FROM ${seasonality_heat} GROUP BY ALL)
ORDER BY paid_year
