-- uses: table_rows
SELECT
    file_path,
    count(*) AS tests_run,
    count(*) FILTER (cell['Result'] = 'PASS') AS tests_passed,
    tests_run - tests_passed AS tests_failed,
    (2000 * tests_passed + tests_run) // (2 * tests_run) / 10 AS pass_rate,
    list_sort(ifnull(list(cell['Test Name']) FILTER (cell['Result'] IS DISTINCT FROM 'PASS'), [])) AS failed_tests
FROM table_rows
WHERE cell['Test Name'] IS NOT NULL
GROUP BY file_path
