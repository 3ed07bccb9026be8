"""Source system codes and table partitioning conventions for the retail jobs."""

from tablewright.warehouse import monthly

# Order statuses, in lifecycle order.
ORDER_STATUSES = ("placed", "shipped", "completed", "return_pending", "returned")
UNSETTLED_STATUSES = ("placed", "shipped", "return_pending")
RETURN_STATUSES = ("return_pending", "returned")

# Accepted payment methods for an order.
PAYMENT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")

# Gender options on the account form.
GENDERS = ("Female", "Male", "Non-binary")

# Export timestamp (UTC) of the raw tables and live accounts.
EXPORTED_AT = "2025-07-01 00:00:00"

# When an order has multiple changes, keep the one that sorts highest by these columns.
CHANGE_ORDERING_COLUMNS = ("updated_at", "change_id")

# Changes only affect the last few months, so older monthly partitions are never rewritten.
ORDER_MONTH_PARTITION = monthly("order_date")
UPDATE_MONTH_PARTITION = monthly("updated_at")
