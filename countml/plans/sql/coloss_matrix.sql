WITH cur AS (
    SELECT model, id, Class_1, Class_2, Class_3, Class_4, Class_5, Class_6, Class_7, Class_8, Class_9, written_at FROM (
        SELECT *, row_number() OVER (PARTITION BY model, id ORDER BY written_at DESC, Class_1 DESC, Class_2 DESC, Class_3 DESC, Class_4 DESC, Class_5 DESC, Class_6 DESC, Class_7 DESC, Class_8 DESC, Class_9 DESC) AS rn
        FROM predictions WHERE Class_1 IS NOT NULL AND Class_2 IS NOT NULL AND Class_3 IS NOT NULL AND Class_4 IS NOT NULL AND Class_5 IS NOT NULL AND Class_6 IS NOT NULL AND Class_7 IS NOT NULL AND Class_8 IS NOT NULL AND Class_9 IS NOT NULL) WHERE rn = 1),
fl AS (SELECT model, id, greatest(Class_1, 1e-15) AS f1, greatest(Class_2, 1e-15) AS f2, greatest(Class_3, 1e-15) AS f3, greatest(Class_4, 1e-15) AS f4, greatest(Class_5, 1e-15) AS f5, greatest(Class_6, 1e-15) AS f6, greatest(Class_7, 1e-15) AS f7, greatest(Class_8, 1e-15) AS f8, greatest(Class_9, 1e-15) AS f9 FROM cur),
nrm AS (SELECT model, id, least(greatest(f1 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p1, least(greatest(f2 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p2, least(greatest(f3 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p3, least(greatest(f4 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p4, least(greatest(f5 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p5, least(greatest(f6 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p6, least(greatest(f7 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p7, least(greatest(f8 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p8, least(greatest(f9 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p9 FROM fl),
ya AS (SELECT model, id, CASE WHEN p1 = greatest(p1, p2, p3, p4, p5, p6, p7, p8, p9) THEN 1.0 ELSE 0.0 END AS y1, CASE WHEN p2 = greatest(p1, p2, p3, p4, p5, p6, p7, p8, p9) THEN 1.0 ELSE 0.0 END AS y2, CASE WHEN p3 = greatest(p1, p2, p3, p4, p5, p6, p7, p8, p9) THEN 1.0 ELSE 0.0 END AS y3, CASE WHEN p4 = greatest(p1, p2, p3, p4, p5, p6, p7, p8, p9) THEN 1.0 ELSE 0.0 END AS y4, CASE WHEN p5 = greatest(p1, p2, p3, p4, p5, p6, p7, p8, p9) THEN 1.0 ELSE 0.0 END AS y5, CASE WHEN p6 = greatest(p1, p2, p3, p4, p5, p6, p7, p8, p9) THEN 1.0 ELSE 0.0 END AS y6, CASE WHEN p7 = greatest(p1, p2, p3, p4, p5, p6, p7, p8, p9) THEN 1.0 ELSE 0.0 END AS y7, CASE WHEN p8 = greatest(p1, p2, p3, p4, p5, p6, p7, p8, p9) THEN 1.0 ELSE 0.0 END AS y8, CASE WHEN p9 = greatest(p1, p2, p3, p4, p5, p6, p7, p8, p9) THEN 1.0 ELSE 0.0 END AS y9 FROM nrm),
pairs AS (SELECT a.model AS model_a, b.model AS model_b, count(*) AS n, sum((a.y1 * ln(b.p1) + (1 - a.y1) * ln(1 - b.p1)) + (a.y2 * ln(b.p2) + (1 - a.y2) * ln(1 - b.p2)) + (a.y3 * ln(b.p3) + (1 - a.y3) * ln(1 - b.p3)) + (a.y4 * ln(b.p4) + (1 - a.y4) * ln(1 - b.p4)) + (a.y5 * ln(b.p5) + (1 - a.y5) * ln(1 - b.p5)) + (a.y6 * ln(b.p6) + (1 - a.y6) * ln(1 - b.p6)) + (a.y7 * ln(b.p7) + (1 - a.y7) * ln(1 - b.p7)) + (a.y8 * ln(b.p8) + (1 - a.y8) * ln(1 - b.p8)) + (a.y9 * ln(b.p9) + (1 - a.y9) * ln(1 - b.p9))) AS s
          FROM ya a JOIN nrm b ON a.id = b.id AND a.model <> b.model GROUP BY ALL),
models AS (SELECT DISTINCT model FROM cur),
own AS (SELECT model, count(*) AS n FROM cur GROUP BY model)
SELECT ma.model AS model_a, mb.model AS model_b,
    CASE WHEN ma.model = mb.model THEN own.n ELSE coalesce(pairs.n, 0) END AS n_ids,
    CASE WHEN ma.model = mb.model THEN 1.0 ELSE -pairs.s / (pairs.n * 9) END AS loss
FROM models ma CROSS JOIN models mb
LEFT JOIN pairs ON pairs.model_a = ma.model AND pairs.model_b = mb.model
LEFT JOIN own ON own.model = ma.model
