-- Current lines with the columns of their city.
SELECT * FROM {{current_lines}} LEFT JOIN cities USING (city_id)
