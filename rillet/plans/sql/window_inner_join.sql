WITH items AS (SELECT DISTINCT * FROM order_items),
orders AS (SELECT DISTINCT * FROM shop_orders)
SELECT i.item_id, i.order_id, i.item_ms, i.sku, o.money
FROM items i JOIN orders o
  ON i.order_id = o.order_id AND i.item_ms - (i.item_ms % 5000) = o.order_ms - (o.order_ms % 5000)
