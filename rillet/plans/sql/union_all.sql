SELECT order_id, order_ms, money FROM shop_orders
UNION ALL
SELECT order_id, order_ms, money FROM shop_orders
