-- uses: check_csv_records
WITH sound AS MATERIALIZED (
    SELECT * FROM csv_lines ANTI JOIN check_csv_records USING (file_id, record_no)
)
SELECT file_id, record_no, table_name,
       map(header, list_transform(fields, lambda field: nullif(field, ''))) AS cell
FROM sound
