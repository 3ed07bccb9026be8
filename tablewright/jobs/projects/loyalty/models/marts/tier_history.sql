-- When each customer was in which tier.
SELECT customer_id, tier FROM {members}
