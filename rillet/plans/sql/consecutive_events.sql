WITH ordered AS (
    SELECT user_id, seq, state, epoch_s,
        LAG(state) OVER w AS prev_state, LAG(epoch_s) OVER w AS prev_s, LAG(seq) OVER w AS prev_seq
    FROM login_attempts
    WHERE epoch_s IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
)
SELECT user_id, prev_seq AS first_seq, seq AS second_seq, prev_s AS first_s, epoch_s AS second_s
FROM ordered
WHERE prev_state = 'failure' AND state = 'failure' AND epoch_s - prev_s < 3
