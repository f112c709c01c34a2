WITH placed AS (SELECT DISTINCT order_id, money FROM shop_orders),
lines AS (SELECT DISTINCT item_id, order_id, amount, price FROM order_items),
sums AS (
    SELECT order_id, COUNT(*) AS items,
        CASE WHEN COUNT(amount) = COUNT(*) THEN CAST(SUM(CAST(amount * price AS DECIMAL(38, 10))) AS DOUBLE) END AS items_money
    FROM lines
    GROUP BY order_id
),
ids AS (SELECT order_id FROM placed UNION SELECT order_id FROM lines)
SELECT i.order_id, p.money AS order_money, COALESCE(s.items, 0) AS items, s.items_money,
    CASE WHEN p.order_id IS NULL THEN 'no_order' WHEN s.items IS NULL THEN 'no_items'
        WHEN p.money IS NULL OR s.items_money IS NULL THEN 'unknown'
        WHEN ABS(p.money - s.items_money) < 0.005 THEN 'equal' ELSE 'different' END AS status
FROM ids i
LEFT JOIN placed p ON p.order_id = i.order_id
LEFT JOIN sums s ON s.order_id IS NOT DISTINCT FROM i.order_id
