-- uses: manufacturer_spellings
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.manufacturer AS member, b.manufacturer AS neighbour
    FROM manufacturer_spellings a
    JOIN manufacturer_spellings b ON a.form != '' AND b.form != '' AND levenshtein(a.form, b.form) <= 1
),
reached AS (
    SELECT manufacturer, mentions, manufacturer AS member FROM manufacturer_spellings
    UNION
    SELECT manufacturer, mentions, neighbour FROM reached JOIN links USING (member)
)
SELECT
    r.manufacturer, r.mentions,
    first(r.member ORDER BY s.mentions DESC, r.member) AS canonical_name,
    count(*) AS group_size
FROM reached r
JOIN manufacturer_spellings s ON s.manufacturer = r.member
GROUP BY ALL
