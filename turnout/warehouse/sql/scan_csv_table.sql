-- uses: csv_lines
SELECT file_id, record_no, field_no, header[field_no] AS column_name,
       nullif(fields[field_no], '') AS field_value
FROM (SELECT *, generate_subscripts(fields, 1)::INT AS field_no FROM csv_lines)
