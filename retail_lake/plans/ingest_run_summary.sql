-- Per feed run: pages fetched and kept, products kept, stop reason.
WITH {{pages_walked}}
SELECT r.feed_id, r.run_date, r.attempt, r.pages_fetched, r.last_page,
       CAST(COALESCE((SELECT SUM(k.product_count) FROM kept_pages k
                      WHERE k.feed_id = r.feed_id AND k.run_date = r.run_date AND k.attempt = r.attempt), 0)
            AS BIGINT) AS products_kept,
       COALESCE(r.reason, 'end_of_input') AS stop_reason, r.stop_page, r.latest
FROM runs_walked r
