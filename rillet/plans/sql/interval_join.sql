WITH items AS (SELECT DISTINCT * FROM order_items),
orders AS (SELECT DISTINCT * FROM shop_orders)
SELECT i.item_id, i.order_id, i.item_ms, o.order_ms, o.money
FROM items i JOIN orders o
  ON i.order_id = o.order_id AND o.order_ms BETWEEN i.item_ms - 1000 AND i.item_ms + 1000
