-- Each line's highest revision, once.
SELECT * FROM {{priced_revisions}}
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) = 1
