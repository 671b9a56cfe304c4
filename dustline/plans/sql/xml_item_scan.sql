SELECT * EXCLUDE (usable) FROM feed_items
