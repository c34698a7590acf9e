-- Per fetched page: status, JSON-object flag, page-count claim, product count.
WITH {{pages_walked}}
SELECT response_id, feed_id, run_date, attempt, page, http_status, parsed, total_pages, product_count
FROM pages_parsed
