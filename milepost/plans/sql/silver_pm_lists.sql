-- Current lists with the start and end of their timeframe.
SELECT
    id AS list_id, subject_id AS project_id, name AS list_name,
    starts.instant AS timeframe_start, ends.instant AS timeframe_end
FROM current_lists
LEFT JOIN timeframe_instants AS starts ON starts.text = timeframe[1]
LEFT JOIN timeframe_instants AS ends ON ends.text = timeframe[2]
