-- uses: search_chunks
-- The hashed vector of every chunk text and every question.
WITH texts AS (
    SELECT text, md5(text) AS id
    FROM (SELECT chunk_to_embed AS text FROM search_chunks UNION SELECT question FROM search_questions)
    WHERE text IS NOT NULL
),
digests AS (SELECT DISTINCT id, md5(lower(unnest(regexp_extract_all(text, '[\pL\pN]+')))) AS digest FROM texts),
weights AS (
    SELECT id, ('0x' || digest[1:2])::BIGINT AS place, sum(1 - 2 * (('0x' || digest[3:4])::INTEGER % 2))::DOUBLE AS weight
    FROM digests
    GROUP BY ALL
),
vectors AS (
    SELECT id, list(ifnull(weight, 0) ORDER BY place) AS weights, sqrt(sum(ifnull(weight, 0) ** 2)) AS norm
    FROM (SELECT id, unnest(range(256)) AS place FROM texts) LEFT JOIN weights USING (id, place)
    GROUP BY id
)
SELECT text, norm, [weight / greatest(norm, 1) FOR weight IN weights] AS embedding FROM texts JOIN vectors USING (id)
