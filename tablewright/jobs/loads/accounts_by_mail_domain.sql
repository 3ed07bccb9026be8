SELECT string_split(email, '@')[-1] AS mail_domain, count(*) AS accounts
FROM raw_users WHERE email LIKE '%@%' GROUP BY mail_domain
