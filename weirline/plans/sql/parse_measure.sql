SELECT value_text, n_rows, measure
FROM (SELECT value_text, count(*) AS n_rows FROM series_rows GROUP BY value_text)
LEFT JOIN (SELECT DISTINCT value_text, measure FROM typed_cells) USING (value_text)
