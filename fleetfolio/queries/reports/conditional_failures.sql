-- uses: certificate_catalog test_result_summary
SELECT
    manufacturer,
    count(*) AS conditional_reports,
    list_sort(list_distinct(list(certification_id))) AS certification_ids,
    ifnull(sum(tests_failed), 0)::BIGINT AS tests_failed,
    list_sort(list_distinct(flatten(list(ifnull(failed_tests, []))))) AS failed_tests
FROM certificate_catalog LEFT JOIN test_result_summary USING (file_path)
WHERE certification_status = 'CONDITIONAL'
GROUP BY manufacturer
