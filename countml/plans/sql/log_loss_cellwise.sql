WITH r AS (
WITH cur AS (
    SELECT model, id, Class_1, Class_2, Class_3, Class_4, Class_5, Class_6, Class_7, Class_8, Class_9, written_at FROM (
        SELECT *, row_number() OVER (PARTITION BY model, id ORDER BY written_at DESC, Class_1 DESC, Class_2 DESC, Class_3 DESC, Class_4 DESC, Class_5 DESC, Class_6 DESC, Class_7 DESC, Class_8 DESC, Class_9 DESC) AS rn
        FROM train_predictions WHERE Class_1 IS NOT NULL AND Class_2 IS NOT NULL AND Class_3 IS NOT NULL AND Class_4 IS NOT NULL AND Class_5 IS NOT NULL AND Class_6 IS NOT NULL AND Class_7 IS NOT NULL AND Class_8 IS NOT NULL AND Class_9 IS NOT NULL) WHERE rn = 1),
truth AS (
    SELECT id, min(target) AS label, list_position(['Class_1', 'Class_2', 'Class_3', 'Class_4', 'Class_5', 'Class_6', 'Class_7', 'Class_8', 'Class_9'], min(target)) - 1 AS label_idx
    FROM train_counts WHERE target IS NOT NULL GROUP BY id
    HAVING count(DISTINCT target) = 1 AND min(target) IN ('Class_1', 'Class_2', 'Class_3', 'Class_4', 'Class_5', 'Class_6', 'Class_7', 'Class_8', 'Class_9')),
j AS (SELECT c.*, t.label, t.label_idx FROM cur c JOIN truth t USING (id)),
fl AS (SELECT model, id, label, label_idx, greatest(Class_1, 1e-15) AS f1, greatest(Class_2, 1e-15) AS f2, greatest(Class_3, 1e-15) AS f3, greatest(Class_4, 1e-15) AS f4, greatest(Class_5, 1e-15) AS f5, greatest(Class_6, 1e-15) AS f6, greatest(Class_7, 1e-15) AS f7, greatest(Class_8, 1e-15) AS f8, greatest(Class_9, 1e-15) AS f9 FROM j),
nrm AS (SELECT model, id, label, label_idx, least(greatest(f1 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p1, least(greatest(f2 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p2, least(greatest(f3 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p3, least(greatest(f4 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p4, least(greatest(f5 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p5, least(greatest(f6 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p6, least(greatest(f7 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p7, least(greatest(f8 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p8, least(greatest(f9 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p9 FROM fl)
SELECT model, count(*) AS n_rows,
    -sum(((CASE WHEN label_idx = 0 THEN 1.0 ELSE 0.0 END) * ln(p1) + (1 - (CASE WHEN label_idx = 0 THEN 1.0 ELSE 0.0 END)) * ln(1 - p1)) + ((CASE WHEN label_idx = 1 THEN 1.0 ELSE 0.0 END) * ln(p2) + (1 - (CASE WHEN label_idx = 1 THEN 1.0 ELSE 0.0 END)) * ln(1 - p2)) + ((CASE WHEN label_idx = 2 THEN 1.0 ELSE 0.0 END) * ln(p3) + (1 - (CASE WHEN label_idx = 2 THEN 1.0 ELSE 0.0 END)) * ln(1 - p3)) + ((CASE WHEN label_idx = 3 THEN 1.0 ELSE 0.0 END) * ln(p4) + (1 - (CASE WHEN label_idx = 3 THEN 1.0 ELSE 0.0 END)) * ln(1 - p4)) + ((CASE WHEN label_idx = 4 THEN 1.0 ELSE 0.0 END) * ln(p5) + (1 - (CASE WHEN label_idx = 4 THEN 1.0 ELSE 0.0 END)) * ln(1 - p5)) + ((CASE WHEN label_idx = 5 THEN 1.0 ELSE 0.0 END) * ln(p6) + (1 - (CASE WHEN label_idx = 5 THEN 1.0 ELSE 0.0 END)) * ln(1 - p6)) + ((CASE WHEN label_idx = 6 THEN 1.0 ELSE 0.0 END) * ln(p7) + (1 - (CASE WHEN label_idx = 6 THEN 1.0 ELSE 0.0 END)) * ln(1 - p7)) + ((CASE WHEN label_idx = 7 THEN 1.0 ELSE 0.0 END) * ln(p8) + (1 - (CASE WHEN label_idx = 7 THEN 1.0 ELSE 0.0 END)) * ln(1 - p8)) + ((CASE WHEN label_idx = 8 THEN 1.0 ELSE 0.0 END) * ln(p9) + (1 - (CASE WHEN label_idx = 8 THEN 1.0 ELSE 0.0 END)) * ln(1 - p9))) / (count(*) * 9) AS cellwise,
    -sum(ln(list_extract([p1, p2, p3, p4, p5, p6, p7, p8, p9], label_idx + 1))) / count(*) AS multiclass,
    -sum(ln(list_extract([p1, p2, p3, p4, p5, p6, p7, p8, p9], label_idx + 1))) / 9 AS class_mean,
    -sum((((CASE WHEN label_idx = 0 THEN 1.0 ELSE 0.0 END) - p1) * ln(p1)) + (((CASE WHEN label_idx = 1 THEN 1.0 ELSE 0.0 END) - p2) * ln(p2)) + (((CASE WHEN label_idx = 2 THEN 1.0 ELSE 0.0 END) - p3) * ln(p3)) + (((CASE WHEN label_idx = 3 THEN 1.0 ELSE 0.0 END) - p4) * ln(p4)) + (((CASE WHEN label_idx = 4 THEN 1.0 ELSE 0.0 END) - p5) * ln(p5)) + (((CASE WHEN label_idx = 5 THEN 1.0 ELSE 0.0 END) - p6) * ln(p6)) + (((CASE WHEN label_idx = 6 THEN 1.0 ELSE 0.0 END) - p7) * ln(p7)) + (((CASE WHEN label_idx = 7 THEN 1.0 ELSE 0.0 END) - p8) * ln(p8)) + (((CASE WHEN label_idx = 8 THEN 1.0 ELSE 0.0 END) - p9) * ln(p9))) / count(*) AS residual,
    -sum((abs((CASE WHEN label_idx = 0 THEN 1.0 ELSE 0.0 END) - p1) * abs(ln(p1))) + (abs((CASE WHEN label_idx = 1 THEN 1.0 ELSE 0.0 END) - p2) * abs(ln(p2))) + (abs((CASE WHEN label_idx = 2 THEN 1.0 ELSE 0.0 END) - p3) * abs(ln(p3))) + (abs((CASE WHEN label_idx = 3 THEN 1.0 ELSE 0.0 END) - p4) * abs(ln(p4))) + (abs((CASE WHEN label_idx = 4 THEN 1.0 ELSE 0.0 END) - p5) * abs(ln(p5))) + (abs((CASE WHEN label_idx = 5 THEN 1.0 ELSE 0.0 END) - p6) * abs(ln(p6))) + (abs((CASE WHEN label_idx = 6 THEN 1.0 ELSE 0.0 END) - p7) * abs(ln(p7))) + (abs((CASE WHEN label_idx = 7 THEN 1.0 ELSE 0.0 END) - p8) * abs(ln(p8))) + (abs((CASE WHEN label_idx = 8 THEN 1.0 ELSE 0.0 END) - p9) * abs(ln(p9)))) / count(*) AS distance,
    sum((sign((CASE WHEN label_idx = 0 THEN 1.0 ELSE 0.0 END) - p1) * ln(1 + least(greatest(abs((CASE WHEN label_idx = 0 THEN 1.0 ELSE 0.0 END) - p1), 1e-15), 1 - 1e-15))) + (sign((CASE WHEN label_idx = 1 THEN 1.0 ELSE 0.0 END) - p2) * ln(1 + least(greatest(abs((CASE WHEN label_idx = 1 THEN 1.0 ELSE 0.0 END) - p2), 1e-15), 1 - 1e-15))) + (sign((CASE WHEN label_idx = 2 THEN 1.0 ELSE 0.0 END) - p3) * ln(1 + least(greatest(abs((CASE WHEN label_idx = 2 THEN 1.0 ELSE 0.0 END) - p3), 1e-15), 1 - 1e-15))) + (sign((CASE WHEN label_idx = 3 THEN 1.0 ELSE 0.0 END) - p4) * ln(1 + least(greatest(abs((CASE WHEN label_idx = 3 THEN 1.0 ELSE 0.0 END) - p4), 1e-15), 1 - 1e-15))) + (sign((CASE WHEN label_idx = 4 THEN 1.0 ELSE 0.0 END) - p5) * ln(1 + least(greatest(abs((CASE WHEN label_idx = 4 THEN 1.0 ELSE 0.0 END) - p5), 1e-15), 1 - 1e-15))) + (sign((CASE WHEN label_idx = 5 THEN 1.0 ELSE 0.0 END) - p6) * ln(1 + least(greatest(abs((CASE WHEN label_idx = 5 THEN 1.0 ELSE 0.0 END) - p6), 1e-15), 1 - 1e-15))) + (sign((CASE WHEN label_idx = 6 THEN 1.0 ELSE 0.0 END) - p7) * ln(1 + least(greatest(abs((CASE WHEN label_idx = 6 THEN 1.0 ELSE 0.0 END) - p7), 1e-15), 1 - 1e-15))) + (sign((CASE WHEN label_idx = 7 THEN 1.0 ELSE 0.0 END) - p8) * ln(1 + least(greatest(abs((CASE WHEN label_idx = 7 THEN 1.0 ELSE 0.0 END) - p8), 1e-15), 1 - 1e-15))) + (sign((CASE WHEN label_idx = 8 THEN 1.0 ELSE 0.0 END) - p9) * ln(1 + least(greatest(abs((CASE WHEN label_idx = 8 THEN 1.0 ELSE 0.0 END) - p9), 1e-15), 1 - 1e-15)))) AS signed_error_total
FROM nrm GROUP BY model
)
SELECT model, n_rows, cellwise AS loss FROM r
