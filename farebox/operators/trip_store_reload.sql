-- Trips written by a full reload: one per distinct trip id.
SELECT count(DISTINCT trip_id) AS trips_written FROM trips
