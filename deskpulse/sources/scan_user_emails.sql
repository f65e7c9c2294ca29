-- Every address row, repeats kept.
SELECT user_id, email FROM user_emails
