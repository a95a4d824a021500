SELECT DISTINCT customer_id, '1' AS migrated_from_HC FROM points_changes
WHERE description = 'Migrace zákazníka ze staré aplikace HC Lymet' AND customer_id IS NOT NULL
