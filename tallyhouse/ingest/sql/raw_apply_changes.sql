-- The winning image of each record.
SELECT *, count(*) OVER (PARTITION BY table_name, record_id) AS image_count
FROM ${image_arrivals}
QUALIFY row_number() OVER (
    PARTITION BY table_name, record_id ORDER BY ingested_at DESC, change_id DESC NULLS LAST
) = 1
