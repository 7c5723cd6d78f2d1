-- How the symbols of each sector stand against their 30-day means.
SELECT
    l.sector,
    count(DISTINCT d.symbol) AS symbols,
    count_if(d.pct_30d > 0) AS above_30d,
    CAST(round(sum(CAST(d.pct_30d AS DECIMAL(18, 2))) / count(d.pct_30d), 2) AS DOUBLE) AS mean_pct_30d
FROM {deviations} d
LEFT JOIN {listings} l ON l.symbol = d.symbol
GROUP BY l.sector
