-- Keys a merge of the staged files would insert or update.
WITH {{staged_winners}}, {{served_current}},
j AS (
    SELECT s.*, c.dt AS c_dt, c.product_name AS c_product_name, c.category AS c_category,
           c.units_sold AS c_units_sold, c.revenue AS c_revenue, c.avg_unit_price AS c_avg_unit_price,
           c.regular_price AS c_regular_price, c.sale_price AS c_sale_price,
           c.discount_pct AS c_discount_pct, c.margin_pct AS c_margin_pct,
           c.stock_on_hand AS c_stock_on_hand, c.stock_reserved AS c_stock_reserved,
           c.stock_out_rate AS c_stock_out_rate, c.dt IS NOT NULL AS matched
    FROM staged_winners s LEFT JOIN served_current c
      ON s.dt IS NOT DISTINCT FROM c.dt AND s.sku IS NOT DISTINCT FROM c.sku
     AND s.store_id IS NOT DISTINCT FROM c.store_id
),
a AS (
    SELECT *, CASE
        WHEN NOT matched THEN 'insert'
        WHEN product_name IS DISTINCT FROM c_product_name OR category IS DISTINCT FROM c_category
          OR units_sold IS DISTINCT FROM c_units_sold OR revenue IS DISTINCT FROM c_revenue
          OR avg_unit_price IS DISTINCT FROM c_avg_unit_price OR regular_price IS DISTINCT FROM c_regular_price
          OR sale_price IS DISTINCT FROM c_sale_price OR discount_pct IS DISTINCT FROM c_discount_pct
          OR margin_pct IS DISTINCT FROM c_margin_pct OR stock_on_hand IS DISTINCT FROM c_stock_on_hand
          OR stock_reserved IS DISTINCT FROM c_stock_reserved OR stock_out_rate IS DISTINCT FROM c_stock_out_rate
        THEN 'update' END AS action
    FROM j
)
SELECT dt, sku, store_id, action,
       CASE WHEN NOT matched THEN units_sold ELSE units_sold - c_units_sold END AS units_sold_delta,
       CASE WHEN NOT matched THEN revenue ELSE revenue - c_revenue END AS revenue_delta
FROM a WHERE action IS NOT NULL
