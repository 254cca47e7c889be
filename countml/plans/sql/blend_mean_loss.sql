WITH cur AS (
    SELECT model, id, Class_1, Class_2, Class_3, Class_4, Class_5, Class_6, Class_7, Class_8, Class_9, written_at FROM (
        SELECT *, row_number() OVER (PARTITION BY model, id ORDER BY written_at DESC, Class_1 DESC, Class_2 DESC, Class_3 DESC, Class_4 DESC, Class_5 DESC, Class_6 DESC, Class_7 DESC, Class_8 DESC, Class_9 DESC) AS rn
        FROM train_predictions WHERE Class_1 IS NOT NULL AND Class_2 IS NOT NULL AND Class_3 IS NOT NULL AND Class_4 IS NOT NULL AND Class_5 IS NOT NULL AND Class_6 IS NOT NULL AND Class_7 IS NOT NULL AND Class_8 IS NOT NULL AND Class_9 IS NOT NULL) WHERE rn = 1),
truth AS (
    SELECT id, min(target) AS label, list_position(['Class_1', 'Class_2', 'Class_3', 'Class_4', 'Class_5', 'Class_6', 'Class_7', 'Class_8', 'Class_9'], min(target)) - 1 AS label_idx
    FROM train_counts WHERE target IS NOT NULL GROUP BY id
    HAVING count(DISTINCT target) = 1 AND min(target) IN ('Class_1', 'Class_2', 'Class_3', 'Class_4', 'Class_5', 'Class_6', 'Class_7', 'Class_8', 'Class_9')),
tc AS (SELECT * FROM cur WHERE id IN (SELECT id FROM truth)),
top AS (SELECT model FROM (SELECT model, count(*) AS n FROM tc GROUP BY model) ORDER BY n DESC, model LIMIT 3),
lc AS (SELECT * FROM tc WHERE model IN (SELECT model FROM top)),
fl AS (SELECT model, id, greatest(Class_1, 1e-15) AS f1, greatest(Class_2, 1e-15) AS f2, greatest(Class_3, 1e-15) AS f3, greatest(Class_4, 1e-15) AS f4, greatest(Class_5, 1e-15) AS f5, greatest(Class_6, 1e-15) AS f6, greatest(Class_7, 1e-15) AS f7, greatest(Class_8, 1e-15) AS f8, greatest(Class_9, 1e-15) AS f9 FROM lc),
nrm AS (SELECT model, id, least(greatest(f1 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p1, least(greatest(f2 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p2, least(greatest(f3 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p3, least(greatest(f4 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p4, least(greatest(f5 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p5, least(greatest(f6 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p6, least(greatest(f7 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p7, least(greatest(f8 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p8, least(greatest(f9 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p9 FROM fl),
b AS (SELECT id, count(*) AS m, avg(p1) AS x1, avg(p2) AS x2, avg(p3) AS x3, avg(p4) AS x4, avg(p5) AS x5, avg(p6) AS x6, avg(p7) AS x7, avg(p8) AS x8, avg(p9) AS x9 FROM nrm GROUP BY id HAVING count(*) = (SELECT count(*) FROM top)),
blended AS (SELECT id, x1 AS Class_1, x2 AS Class_2, x3 AS Class_3, x4 AS Class_4, x5 AS Class_5, x6 AS Class_6, x7 AS Class_7, x8 AS Class_8, x9 AS Class_9 FROM b)
SELECT count(*) AS n_rows, -avg(ln(least(greatest(list_extract([Class_1, Class_2, Class_3, Class_4, Class_5, Class_6, Class_7, Class_8, Class_9], t.label_idx + 1), 1e-15), 1 - 1e-15))) AS log_loss
FROM blended JOIN truth t USING (id)
