SELECT id,
       if(email IS NULL, NULL, split_part(email, '@', 1)) AS mailbox,
       if(email IS NULL, NULL, split_part(email, '@', 2)) AS mail_domain,
       string_split(email, '.')[-1] AS last_label,
       if(ip_address IS NULL, NULL, split_part(ip_address, '.', 2)) AS second_octet
FROM raw_users
