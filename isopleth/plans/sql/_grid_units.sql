grid_units AS (
    SELECT grid_id, count(DISTINCT label)::INTEGER AS label_count, coalesce(palette ILIKE 'anomaly', false) AS anomaly,
        CASE label_count WHEN 1 THEN min(label) WHEN 0 THEN
            CASE if(metric ILIKE 'temp%', lower(right(metric, 2)), NULL)
                WHEN '_f' THEN '°F' WHEN '_c' THEN '°C' WHEN '_k' THEN 'K' ELSE '' END
        END AS unit
    FROM (SELECT grid_id, nullif(trim(units, E' \t\r\n'), '') AS label FROM grid_cells)
    LEFT JOIN map_requests USING (grid_id)
    GROUP BY grid_id, metric, palette
)
