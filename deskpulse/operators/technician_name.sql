-- First name, a blank, login; null parts empty.
SELECT user_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name FROM users
