SELECT seller_display_id, zip_code_prefix, city, state, seller_id AS original_seller_id
FROM sellers JOIN seller_ids USING (seller_id)
