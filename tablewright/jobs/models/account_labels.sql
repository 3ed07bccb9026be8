SELECT id, first_name || ' ' || last_name AS full_name, starts_with(ip_address, '10.') AS is_internal,
       regexp_full_match(email, '(?s).*@mail...\.example') AS is_hosted,
       contains(last_name, '_') AS has_underscore
FROM raw_users
