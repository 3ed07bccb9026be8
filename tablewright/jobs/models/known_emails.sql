SELECT email FROM user_extracts GROUP BY email
