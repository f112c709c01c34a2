SELECT user_id, state, COUNT(*) AS n FROM login_attempts GROUP BY ALL
