WITH nn AS (SELECT * FROM predictions WHERE Class_1 IS NOT NULL AND Class_2 IS NOT NULL AND Class_3 IS NOT NULL AND Class_4 IS NOT NULL AND Class_5 IS NOT NULL AND Class_6 IS NOT NULL AND Class_7 IS NOT NULL AND Class_8 IS NOT NULL AND Class_9 IS NOT NULL),
b AS (SELECT model, max(Class_1) AS b1, max(Class_2) AS b2, max(Class_3) AS b3, max(Class_4) AS b4, max(Class_5) AS b5, max(Class_6) AS b6, max(Class_7) AS b7, max(Class_8) AS b8, max(Class_9) AS b9 FROM nn GROUP BY model)
SELECT nn.model, id, written_at, CAST(Class_1 = b1 AS INTEGER) AS Class_1, CAST(Class_2 = b2 AS INTEGER) AS Class_2, CAST(Class_3 = b3 AS INTEGER) AS Class_3, CAST(Class_4 = b4 AS INTEGER) AS Class_4, CAST(Class_5 = b5 AS INTEGER) AS Class_5, CAST(Class_6 = b6 AS INTEGER) AS Class_6, CAST(Class_7 = b7 AS INTEGER) AS Class_7, CAST(Class_8 = b8 AS INTEGER) AS Class_8, CAST(Class_9 = b9 AS INTEGER) AS Class_9
FROM nn JOIN b USING (model)
