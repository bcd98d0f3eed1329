-- The current lines that tell who bought when.
SELECT * FROM {{current_lines}} WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
