WITH cur AS (
    SELECT model, id, Class_1, Class_2, Class_3, Class_4, Class_5, Class_6, Class_7, Class_8, Class_9, written_at FROM (
        SELECT *, row_number() OVER (PARTITION BY model, id ORDER BY written_at DESC, Class_1 DESC, Class_2 DESC, Class_3 DESC, Class_4 DESC, Class_5 DESC, Class_6 DESC, Class_7 DESC, Class_8 DESC, Class_9 DESC) AS rn
        FROM predictions WHERE Class_1 IS NOT NULL AND Class_2 IS NOT NULL AND Class_3 IS NOT NULL AND Class_4 IS NOT NULL AND Class_5 IS NOT NULL AND Class_6 IS NOT NULL AND Class_7 IS NOT NULL AND Class_8 IS NOT NULL AND Class_9 IS NOT NULL) WHERE rn = 1),
tc AS (SELECT * FROM cur WHERE id IN (SELECT id FROM submission_template)),
fl AS (SELECT model, id, greatest(Class_1, 1e-15) AS f1, greatest(Class_2, 1e-15) AS f2, greatest(Class_3, 1e-15) AS f3, greatest(Class_4, 1e-15) AS f4, greatest(Class_5, 1e-15) AS f5, greatest(Class_6, 1e-15) AS f6, greatest(Class_7, 1e-15) AS f7, greatest(Class_8, 1e-15) AS f8, greatest(Class_9, 1e-15) AS f9 FROM tc),
nrm AS (SELECT model, id, least(greatest(f1 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p1, least(greatest(f2 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p2, least(greatest(f3 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p3, least(greatest(f4 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p4, least(greatest(f5 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p5, least(greatest(f6 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p6, least(greatest(f7 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p7, least(greatest(f8 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p8, least(greatest(f9 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p9 FROM fl),
agg AS (SELECT model, count(*) AS n_ids, sum(p1) AS s1, sum(p2) AS s2, sum(p3) AS s3, sum(p4) AS s4, sum(p5) AS s5, sum(p6) AS s6, sum(p7) AS s7, sum(p8) AS s8, sum(p9) AS s9 FROM nrm GROUP BY model)
SELECT model, 'Class_' || k AS class,
    list_extract([s1, s2, s3, s4, s5, s6, s7, s8, s9], k) AS mass, n_ids
FROM agg, range(1, 10) r(k)
