SELECT * EXCLUDE (response_id, usable) FROM feed_items WHERE usable
