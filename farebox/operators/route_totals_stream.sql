-- Route totals the stream keeps current, once it has caught up.
SELECT route_id, total_trips, total_revenue FROM @route_summary_build@
