-- Every current tag with its field and field group.
SELECT
    tag.id AS tag_id, tag.name AS tag_name, tag.color AS tag_color, tag.field_id,
    field.name AS field_name, field.field_group_id, field_group.name AS field_group_name
FROM current_lookups AS tag
LEFT JOIN current_lookups AS field ON field.entity = 'fields' AND field.id = tag.field_id
LEFT JOIN current_lookups AS field_group
    ON field_group.entity = 'field_groups' AND field_group.id = field.field_group_id
WHERE tag.entity = 'tags'
