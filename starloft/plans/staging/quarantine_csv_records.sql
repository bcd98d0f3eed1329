SELECT file_name, line_no, raw_line, reason, bad_fields FROM {{csv_records}} WHERE reason IS NOT NULL
