SELECT target AS class, CAST(row_number() OVER (ORDER BY target COLLATE "C") - 1 AS INTEGER) AS code, count(*) AS n_rows
FROM train_counts WHERE target IS NOT NULL GROUP BY target
