WITH refunds AS (SELECT amount::BIGINT AS amount FROM raw_payments WHERE amount < 0),
measured(test_name, failures, warn_above, error_above) AS (
    SELECT 'default', count(*), 0, 0 FROM refunds
    UNION ALL SELECT 'tolerant', count(*), 10, 1000 FROM refunds
    UNION ALL SELECT 'limited', least(count(*), 100), 10, 100 FROM refunds
    UNION ALL SELECT 'weighted', sum(abs(amount))::BIGINT, 0, 1000000 FROM refunds
    UNION ALL SELECT 'null_measure', sum(amount)::BIGINT, 0, 0 FROM raw_payments WHERE amount IS NULL
)
SELECT test_name, failures, (failures > warn_above) IS TRUE AS should_warn,
       (failures > error_above) IS TRUE AS should_error
FROM measured
