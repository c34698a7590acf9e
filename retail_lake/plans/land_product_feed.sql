-- Raw product records of the kept pages of each day's latest attempt.
WITH {{pages_walked}},
items AS (
    SELECT k.run_date AS dt, k.feed_id, k.page, CAST(i AS INTEGER) AS pos,
           json_extract(k.body, '$.products[' || i || ']') AS prod
    FROM kept_pages k, range(k.product_count) AS t(i)
    WHERE k.latest
)
SELECT dt, feed_id, page, pos,
       TRY_CAST(json_extract_string(prod, '$.sku') AS BIGINT) AS sku,
       json_extract_string(prod, '$.name') AS name,
       TRY_CAST(json_extract_string(prod, '$.regularPrice') AS DOUBLE) AS regularPrice,
       TRY_CAST(json_extract_string(prod, '$.salePrice') AS DOUBLE) AS salePrice,
       CASE WHEN json_type(prod, '$.categoryPath') = 'ARRAY' THEN
           list_transform(CAST(json_extract(prod, '$.categoryPath') AS JSON[]),
                          lambda x: {'name': json_extract_string(x, '$.name')}) END AS categoryPath
FROM items
