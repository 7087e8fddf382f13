SELECT scenario, region, item, variable, unit,
    avg(value) FILTER (isfinite(value) AND year = 2000) AS y2000,
    avg(value) FILTER (isfinite(value) AND year = 2010) AS y2010,
    avg(value) FILTER (isfinite(value) AND year = 2020) AS y2020,
    avg(value) FILTER (isfinite(value) AND year = 2030) AS y2030,
    avg(value) FILTER (isfinite(value) AND year = 2040) AS y2040,
    avg(value) FILTER (isfinite(value) AND year = 2050) AS y2050,
    avg(value) FILTER (isfinite(value) AND year = 2060) AS y2060,
    avg(value) FILTER (isfinite(value) AND year = 2070) AS y2070,
    avg(value) FILTER (isfinite(value) AND year = 2080) AS y2080,
    avg(value) FILTER (isfinite(value) AND year = 2090) AS y2090,
    avg(value) FILTER (isfinite(value) AND year = 2100) AS y2100,
    count(*) AS source_rows
FROM ($report_standard)
GROUP BY ALL
