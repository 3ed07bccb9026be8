SELECT id::VARCHAR AS id_string, try_cast(id AS INT) AS id_int, tenure::BIGINT AS tenure_bigint,
       tenure::DOUBLE AS tenure_float, tenure::DECIMAL(28, 6) AS tenure_numeric,
       tenure != 0 AS tenure_boolean, subscribed::INT AS subscribed_int,
       created_at::DATE::TIMESTAMP AS day_timestamp, created_at::VARCHAR AS created_string
FROM people
