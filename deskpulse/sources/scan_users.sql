-- Accounts: id, given name, login.
SELECT user_id, first_name, last_name FROM users
