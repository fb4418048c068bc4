WITH mentions AS (
    SELECT review_score,
           unnest(list_distinct(
               regexp_extract_all(lower(nfc_normalize(review_comment_message)), '\p{L}+'))) AS word
    FROM reviews
    WHERE review_score BETWEEN 1 AND 5
)
SELECT word, count(*) AS reviews, count(*) FILTER (review_score <= 2) AS low_reviews,
       100 * low_reviews / count(*) AS low_score_pct, avg(review_score) AS avg_score
FROM mentions
GROUP BY word
HAVING count(*) >= 5
