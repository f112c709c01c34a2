WITH items AS (SELECT DISTINCT * FROM order_items)
SELECT sku, CAST(SUM(amount) AS BIGINT) AS amount_total FROM items GROUP BY sku
