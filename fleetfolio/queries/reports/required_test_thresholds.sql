-- uses: table_rows
WITH tests AS (
    SELECT *, try_cast(regexp_extract(cell['Measured Value'], '^(-?\d+(\.\d+)?)( |$)', 1) AS DOUBLE) AS reading
    FROM table_rows
    WHERE cell['Test Name'] IS NOT NULL
)
SELECT
    cell['Test Name'] AS test_name,
    cell['Threshold'] AS threshold,
    count(DISTINCT file_path) AS reports,
    count(*) AS tests_run,
    count(*) FILTER (cell['Result'] IS DISTINCT FROM 'PASS') AS tests_failed,
    min(reading) AS min_reading,
    max(reading) AS max_reading
FROM tests
GROUP BY ALL
