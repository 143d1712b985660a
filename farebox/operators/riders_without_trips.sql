-- Registered riders who never took a stored trip.
SELECT user_id, username, registration_date, status FROM riders
WHERE user_id NOT IN (SELECT user_id FROM trips WHERE user_id IS NOT NULL)
