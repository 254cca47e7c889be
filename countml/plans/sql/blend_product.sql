WITH cur AS (
    SELECT model, id, Class_1, Class_2, Class_3, Class_4, Class_5, Class_6, Class_7, Class_8, Class_9, written_at FROM (
        SELECT *, row_number() OVER (PARTITION BY model, id ORDER BY written_at DESC, Class_1 DESC, Class_2 DESC, Class_3 DESC, Class_4 DESC, Class_5 DESC, Class_6 DESC, Class_7 DESC, Class_8 DESC, Class_9 DESC) AS rn
        FROM predictions WHERE Class_1 IS NOT NULL AND Class_2 IS NOT NULL AND Class_3 IS NOT NULL AND Class_4 IS NOT NULL AND Class_5 IS NOT NULL AND Class_6 IS NOT NULL AND Class_7 IS NOT NULL AND Class_8 IS NOT NULL AND Class_9 IS NOT NULL) WHERE rn = 1),
top AS (SELECT model FROM (SELECT model, count(*) AS n FROM cur GROUP BY model) ORDER BY n DESC, model LIMIT 3),
lc AS (SELECT * FROM cur WHERE model IN (SELECT model FROM top)),
fl AS (SELECT model, id, greatest(Class_1, 1e-15) AS f1, greatest(Class_2, 1e-15) AS f2, greatest(Class_3, 1e-15) AS f3, greatest(Class_4, 1e-15) AS f4, greatest(Class_5, 1e-15) AS f5, greatest(Class_6, 1e-15) AS f6, greatest(Class_7, 1e-15) AS f7, greatest(Class_8, 1e-15) AS f8, greatest(Class_9, 1e-15) AS f9 FROM lc),
nrm AS (SELECT model, id, least(greatest(f1 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p1, least(greatest(f2 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p2, least(greatest(f3 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p3, least(greatest(f4 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p4, least(greatest(f5 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p5, least(greatest(f6 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p6, least(greatest(f7 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p7, least(greatest(f8 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p8, least(greatest(f9 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p9 FROM fl),
b AS (SELECT id, count(*) AS m, exp(sum(ln(p1))) AS x1, exp(sum(ln(p2))) AS x2, exp(sum(ln(p3))) AS x3, exp(sum(ln(p4))) AS x4, exp(sum(ln(p5))) AS x5, exp(sum(ln(p6))) AS x6, exp(sum(ln(p7))) AS x7, exp(sum(ln(p8))) AS x8, exp(sum(ln(p9))) AS x9 FROM nrm GROUP BY id HAVING count(*) = (SELECT count(*) FROM top)),
blended AS (SELECT id, least(greatest(greatest(x1, 1e-15) / (greatest(x1, 1e-15) + greatest(x2, 1e-15) + greatest(x3, 1e-15) + greatest(x4, 1e-15) + greatest(x5, 1e-15) + greatest(x6, 1e-15) + greatest(x7, 1e-15) + greatest(x8, 1e-15) + greatest(x9, 1e-15)), 1e-15), 1 - 1e-15) AS Class_1, least(greatest(greatest(x2, 1e-15) / (greatest(x1, 1e-15) + greatest(x2, 1e-15) + greatest(x3, 1e-15) + greatest(x4, 1e-15) + greatest(x5, 1e-15) + greatest(x6, 1e-15) + greatest(x7, 1e-15) + greatest(x8, 1e-15) + greatest(x9, 1e-15)), 1e-15), 1 - 1e-15) AS Class_2, least(greatest(greatest(x3, 1e-15) / (greatest(x1, 1e-15) + greatest(x2, 1e-15) + greatest(x3, 1e-15) + greatest(x4, 1e-15) + greatest(x5, 1e-15) + greatest(x6, 1e-15) + greatest(x7, 1e-15) + greatest(x8, 1e-15) + greatest(x9, 1e-15)), 1e-15), 1 - 1e-15) AS Class_3, least(greatest(greatest(x4, 1e-15) / (greatest(x1, 1e-15) + greatest(x2, 1e-15) + greatest(x3, 1e-15) + greatest(x4, 1e-15) + greatest(x5, 1e-15) + greatest(x6, 1e-15) + greatest(x7, 1e-15) + greatest(x8, 1e-15) + greatest(x9, 1e-15)), 1e-15), 1 - 1e-15) AS Class_4, least(greatest(greatest(x5, 1e-15) / (greatest(x1, 1e-15) + greatest(x2, 1e-15) + greatest(x3, 1e-15) + greatest(x4, 1e-15) + greatest(x5, 1e-15) + greatest(x6, 1e-15) + greatest(x7, 1e-15) + greatest(x8, 1e-15) + greatest(x9, 1e-15)), 1e-15), 1 - 1e-15) AS Class_5, least(greatest(greatest(x6, 1e-15) / (greatest(x1, 1e-15) + greatest(x2, 1e-15) + greatest(x3, 1e-15) + greatest(x4, 1e-15) + greatest(x5, 1e-15) + greatest(x6, 1e-15) + greatest(x7, 1e-15) + greatest(x8, 1e-15) + greatest(x9, 1e-15)), 1e-15), 1 - 1e-15) AS Class_6, least(greatest(greatest(x7, 1e-15) / (greatest(x1, 1e-15) + greatest(x2, 1e-15) + greatest(x3, 1e-15) + greatest(x4, 1e-15) + greatest(x5, 1e-15) + greatest(x6, 1e-15) + greatest(x7, 1e-15) + greatest(x8, 1e-15) + greatest(x9, 1e-15)), 1e-15), 1 - 1e-15) AS Class_7, least(greatest(greatest(x8, 1e-15) / (greatest(x1, 1e-15) + greatest(x2, 1e-15) + greatest(x3, 1e-15) + greatest(x4, 1e-15) + greatest(x5, 1e-15) + greatest(x6, 1e-15) + greatest(x7, 1e-15) + greatest(x8, 1e-15) + greatest(x9, 1e-15)), 1e-15), 1 - 1e-15) AS Class_8, least(greatest(greatest(x9, 1e-15) / (greatest(x1, 1e-15) + greatest(x2, 1e-15) + greatest(x3, 1e-15) + greatest(x4, 1e-15) + greatest(x5, 1e-15) + greatest(x6, 1e-15) + greatest(x7, 1e-15) + greatest(x8, 1e-15) + greatest(x9, 1e-15)), 1e-15), 1 - 1e-15) AS Class_9 FROM b)
SELECT * FROM blended
