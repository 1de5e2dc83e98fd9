-- The newest row of each lookup entry in the greatest run of its own entity.
SELECT *
FROM pm_lookups AS entry
WHERE id IS NOT NULL AND run = (SELECT max(run) FROM pm_lookups WHERE entity = entry.entity)
QUALIFY 1 = row_number() OVER (
    PARTITION BY entity, id
    ORDER BY updated_at DESC, name DESC, state DESC, icon DESC, field_group_id DESC, field_id DESC, color DESC
)
