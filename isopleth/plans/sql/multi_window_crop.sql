SELECT * FROM grid_cells
WHERE (lat BETWEEN 24 AND 50 AND if(lon >= 180, lon - 360, lon) BETWEEN -125 AND -66)
   OR (lat BETWEEN 34 AND 72 AND if(lon >= 180, lon - 360, lon) BETWEEN -25 AND 60)
