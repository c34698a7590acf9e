pages_parsed AS (
    SELECT *,
        COALESCE(json_valid(body) AND json_type(body) = 'OBJECT', FALSE) AS parsed,
        CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              AND regexp_matches(json_extract_string(body, '$.totalPages'), '^\s*[+-]?\d+\s*$')
             THEN TRY_CAST(trim(json_extract_string(body, '$.totalPages')) AS INTEGER) END AS total_pages,
        CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.products') = 'ARRAY'
             THEN CAST(json_array_length(body, '$.products') AS INTEGER) END AS product_count,
        page BETWEEN 1 AND 50 AS in_range
    FROM feed_pages
),
pages_prev AS (
    SELECT *, MAX(CASE WHEN in_range THEN page END) OVER (
        PARTITION BY feed_id, run_date, attempt ORDER BY page, response_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_page
    FROM pages_parsed
),
page_events AS (
    SELECT feed_id, run_date, attempt, COALESCE(prev_page, 0) + 1 AS stop_at, 0 AS stop_after,
           'missing_page' AS reason, COALESCE(prev_page, 0) + 1 AS stop_page
    FROM pages_prev WHERE in_range AND page > COALESCE(prev_page, 0) + 1
    UNION ALL
    SELECT feed_id, run_date, attempt, page, 0,
           CASE WHEN http_status <> 200 THEN 'http_error' WHEN NOT parsed THEN 'bad_body'
                ELSE 'empty_page' END, page
    FROM pages_prev
    WHERE in_range AND (http_status <> 200 OR NOT parsed OR COALESCE(product_count, 0) = 0)
    UNION ALL
    SELECT feed_id, run_date, attempt, page, 1,
           CASE WHEN total_pages IS NOT NULL AND page >= total_pages THEN 'total_pages' ELSE 'max_pages' END,
           CASE WHEN total_pages IS NOT NULL AND page >= total_pages THEN page END
    FROM pages_prev
    WHERE in_range AND NOT (http_status <> 200 OR NOT parsed OR COALESCE(product_count, 0) = 0)
      AND ((total_pages IS NOT NULL AND page >= total_pages) OR page = 50)
),
first_stop AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY feed_id, run_date, attempt ORDER BY stop_at, stop_after, reason) AS rn
        FROM page_events
    ) WHERE rn = 1
),
runs AS (
    SELECT p.feed_id, p.run_date, p.attempt, COUNT(*) AS pages_fetched,
           MAX(p.page) FILTER (WHERE p.in_range) AS max_page,
           ANY_VALUE(s.stop_at) AS stop_at, ANY_VALUE(s.stop_after) AS stop_after, ANY_VALUE(s.reason) AS reason,
           ANY_VALUE(s.stop_page) AS stop_page
    FROM pages_parsed p LEFT JOIN first_stop s
      ON p.feed_id = s.feed_id AND p.run_date = s.run_date AND p.attempt = s.attempt
    GROUP BY p.feed_id, p.run_date, p.attempt
),
runs_walked AS (
    SELECT *,
        CAST(CASE WHEN reason IS NULL THEN COALESCE(max_page, 0) WHEN stop_after = 1 THEN stop_at ELSE stop_at - 1 END AS INTEGER)
            AS last_page,
        attempt = MAX(attempt) OVER (PARTITION BY feed_id, run_date) AS latest
    FROM runs
),
kept_pages AS (
    SELECT p.*, r.latest FROM pages_parsed p JOIN runs_walked r
      ON p.feed_id = r.feed_id AND p.run_date = r.run_date AND p.attempt = r.attempt
    WHERE p.in_range AND p.page <= r.last_page
)
