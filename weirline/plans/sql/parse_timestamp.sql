SELECT ts_text, n_rows, observed_at
FROM (SELECT ts_text, count(*) AS n_rows FROM series_rows GROUP BY ts_text)
LEFT JOIN (SELECT DISTINCT ts_text, observed_at FROM typed_cells) USING (ts_text)
