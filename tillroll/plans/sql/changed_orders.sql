-- Staged orders after all changes. Unchanged orders keep their repeats.
WITH winners AS @winning_changes
SELECT * FROM @stage_orders ANTI JOIN winners USING (order_id)
UNION ALL
SELECT * EXCLUDE (is_deleted) FROM winners WHERE NOT is_deleted
