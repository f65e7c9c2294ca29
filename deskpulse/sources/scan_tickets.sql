-- The ticket table as declared, timestamps cut to whole seconds.
SELECT ticket_id, title, date_trunc('second', created_at) AS created_at,
       date_trunc('second', modified_at) AS modified_at, date_trunc('second', solved_at) AS solved_at,
       status, creator_id, last_updater_id
FROM tickets
