-- DuckDB check of the 'weekly_activity_minutes' result; runs after the row definitions of costing_rows.sql.
SELECT week_no, laser_minutes, bending_minutes, welding_minutes,
       laser_minutes + bending_minutes + welding_minutes AS total_minutes
FROM activity_minutes
