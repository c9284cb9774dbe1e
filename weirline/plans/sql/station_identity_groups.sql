WITH RECURSIVE marks AS (
    SELECT station_id, 'code ' || station_id AS mark FROM stations
    UNION
    SELECT station_id, 'name ' || station_name FROM stations
    UNION
    SELECT station_id, 'code ' || code_text FROM valid_cells SEMI JOIN stations USING (station_id)
), links AS (
    SELECT DISTINCT a.station_id AS a, b.station_id AS b FROM marks a JOIN marks b USING (mark)
), reached (station_id, other) AS (
    SELECT station_id, station_id FROM stations
    UNION
    SELECT station_id, b FROM reached JOIN links ON a = other
)
SELECT station_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY station_id
