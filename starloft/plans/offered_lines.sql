-- Every exported row and every well-formed CSV record, with its net amount.
SELECT * FROM {{priced_revisions}}
UNION ALL BY NAME
SELECT * FROM {{csv_records}} WHERE reason IS NULL
