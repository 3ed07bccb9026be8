-- Refunds should not take back more points than a customer has earned.
SELECT * FROM {members} WHERE points < 0
