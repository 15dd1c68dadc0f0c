-- uses: decode_certificates
WITH listed AS (SELECT *, try_cast(compliance_standards AS JSON) AS entries FROM decode_certificates),
named AS (
    SELECT *, trim(unnest(if(
        json_type(entries) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(entries, '$[*]')),
        entries ->> '$[*]',
        string_split(compliance_standards, ',')
    )), ' ') AS standard
    FROM listed
)
SELECT manufacturer, model_number, standard, count(DISTINCT file_path) AS reports, max(certification_id) AS certification_id
FROM named
WHERE model_number IS NOT NULL AND standard != ''
GROUP BY manufacturer, model_number, standard
