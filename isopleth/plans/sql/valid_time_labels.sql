-- uses: hourly
SELECT validitydate, validitytime, valid_time,
    replace(strftime(valid_time, '%a %d %b %Y · %H:%MZ'), ':00Z', 'Z') AS long_label,
    replace(strftime(valid_time, '%d %b · %H:%MZ'), ':00Z', 'Z') AS short_label,
    count(*) AS row_count
FROM hourly
GROUP BY ALL
