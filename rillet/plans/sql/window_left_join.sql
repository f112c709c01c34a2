WITH items AS (SELECT DISTINCT * FROM order_items),
orders AS (SELECT DISTINCT * FROM shop_orders)
SELECT i.item_id, i.order_id, make_timestamp((i.item_ms - (i.item_ms % 5000)) * 1000) AS window_start,
    i.item_ms, i.sku, o.order_ms, o.money
FROM items i LEFT JOIN orders o
  ON i.order_id = o.order_id AND i.item_ms - (i.item_ms % 5000) = o.order_ms - (o.order_ms % 5000)
