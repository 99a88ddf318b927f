-- What each of three runs inserted and changed.
WITH ${runs 2026-01-01, 2027-01-01, 2027-01-02},
sizes AS (
    SELECT
        run_id, table_name, row_count,
        row_count - lag(row_count, 1, 0) OVER (PARTITION BY table_name ORDER BY run_id) AS inserted
    FROM (FROM summary_1 UNION ALL FROM summary_2 UNION ALL FROM summary_3)
    UNPIVOT (row_count FOR table_name IN (COLUMNS('^(clean|dim|fact|dq)_')))
)
SELECT run_id, table_name, inserted AS inserted_rows, written - inserted AS changed_rows, row_count
FROM sizes
JOIN (FROM writes_1 UNION ALL FROM writes_2 UNION ALL FROM writes_3) USING (run_id, table_name)
