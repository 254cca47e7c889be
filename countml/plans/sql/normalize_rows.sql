WITH nn AS (SELECT * FROM predictions WHERE Class_1 IS NOT NULL AND Class_2 IS NOT NULL AND Class_3 IS NOT NULL AND Class_4 IS NOT NULL AND Class_5 IS NOT NULL AND Class_6 IS NOT NULL AND Class_7 IS NOT NULL AND Class_8 IS NOT NULL AND Class_9 IS NOT NULL),
fl AS (SELECT model, id, written_at, greatest(Class_1, 1e-15) AS f1, greatest(Class_2, 1e-15) AS f2, greatest(Class_3, 1e-15) AS f3, greatest(Class_4, 1e-15) AS f4, greatest(Class_5, 1e-15) AS f5, greatest(Class_6, 1e-15) AS f6, greatest(Class_7, 1e-15) AS f7, greatest(Class_8, 1e-15) AS f8, greatest(Class_9, 1e-15) AS f9 FROM nn),
nrm AS (SELECT model, id, written_at, least(greatest(f1 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p1, least(greatest(f2 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p2, least(greatest(f3 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p3, least(greatest(f4 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p4, least(greatest(f5 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p5, least(greatest(f6 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p6, least(greatest(f7 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p7, least(greatest(f8 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p8, least(greatest(f9 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p9 FROM fl)
SELECT model, id, written_at, p1 AS Class_1, p2 AS Class_2, p3 AS Class_3, p4 AS Class_4, p5 AS Class_5, p6 AS Class_6, p7 AS Class_7, p8 AS Class_8, p9 AS Class_9 FROM nrm
