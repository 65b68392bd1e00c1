"""What the load control queries return, stated in DuckDB SQL over the snapshot tables. The tests compare the two."""

LOGGED_LOADS = """
SELECT entry_id, tablename, message FROM load_control_calls logged
WHERE call_type = 'log' AND coalesce(length(tablename), 0) <= 25 AND coalesce(length(message), 0) <= 255
  AND NOT EXISTS (
      SELECT 1 FROM load_control_calls later
      WHERE later.call_type = 'unlog' AND later.tablename = logged.tablename AND later.entry_id > logged.entry_id)
"""

LATEST_STATE = """
SELECT tablename, count(*) OVER (PARTITION BY tablename) AS calls, entry_id AS last_entry_id,
       call_type = 'log' AS is_logged, CASE WHEN call_type = 'log' THEN message END AS message
FROM load_control_calls WHERE call_type IN ('log', 'unlog') AND tablename IS NOT NULL
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY tablename)
"""

FILE_STATUS = f"""
SELECT coalesce(file_name, tablename) AS file_name,
       CASE WHEN tablename IS NULL THEN 'not_logged' WHEN file_name IS NULL THEN 'missing' ELSE 'ok' END AS file_status,
       last_entry_id AS entry_id
FROM offer_files FULL JOIN (SELECT * FROM ({LATEST_STATE}) WHERE is_logged) ON file_name = tablename
WHERE ends_with(coalesce(file_name, tablename), '.json')
"""
