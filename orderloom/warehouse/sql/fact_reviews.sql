SELECT row_number() OVER (
           ORDER BY order_display_id NULLS FIRST, display_id NULLS FIRST, review_score NULLS FIRST,
                    review_creation_date NULLS FIRST, review_answer_timestamp NULLS FIRST,
                    md5(review_comment_title) NULLS FIRST, md5(review_comment_message) NULLS FIRST
       ) AS review_row_id,
       display_id AS review_display_id, order_display_id, review_score, review_comment_title,
       review_comment_message, review_creation_date, review_answer_timestamp,
       review_id AS original_review_id, order_id AS original_order_id
FROM reviews
LEFT JOIN order_ids USING (order_id)
LEFT JOIN lookups ON prefix = 'REV' AND original_id = review_id
