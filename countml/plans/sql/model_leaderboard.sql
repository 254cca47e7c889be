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
nrm AS (SELECT model, id, label, label_idx, least(greatest(f1 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p1, least(greatest(f2 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p2, least(greatest(f3 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p3, least(greatest(f4 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p4, least(greatest(f5 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p5, least(greatest(f6 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p6, least(greatest(f7 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p7, least(greatest(f8 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p8, least(greatest(f9 / (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9), 1e-15), 1 - 1e-15) AS p9 FROM fl),
s AS (SELECT model, ln(list_extract([p1, p2, p3, p4, p5, p6, p7, p8, p9], label_idx + 1)) AS lp,
      CASE WHEN list_extract([p1, p2, p3, p4, p5, p6, p7, p8, p9], label_idx + 1) = greatest(p1, p2, p3, p4, p5, p6, p7, p8, p9) AND
                ((CASE WHEN p1 = greatest(p1, p2, p3, p4, p5, p6, p7, p8, p9) THEN 1 ELSE 0 END) + (CASE WHEN p2 = greatest(p1, p2, p3, p4, p5, p6, p7, p8, p9) THEN 1 ELSE 0 END) + (CASE WHEN p3 = greatest(p1, p2, p3, p4, p5, p6, p7, p8, p9) THEN 1 ELSE 0 END) + (CASE WHEN p4 = greatest(p1, p2, p3, p4, p5, p6, p7, p8, p9) THEN 1 ELSE 0 END) + (CASE WHEN p5 = greatest(p1, p2, p3, p4, p5, p6, p7, p8, p9) THEN 1 ELSE 0 END) + (CASE WHEN p6 = greatest(p1, p2, p3, p4, p5, p6, p7, p8, p9) THEN 1 ELSE 0 END) + (CASE WHEN p7 = greatest(p1, p2, p3, p4, p5, p6, p7, p8, p9) THEN 1 ELSE 0 END) + (CASE WHEN p8 = greatest(p1, p2, p3, p4, p5, p6, p7, p8, p9) THEN 1 ELSE 0 END) + (CASE WHEN p9 = greatest(p1, p2, p3, p4, p5, p6, p7, p8, p9) THEN 1 ELSE 0 END)) = 1
           THEN 1.0 ELSE 0.0 END AS hit FROM nrm),
m AS (SELECT model, count(*) AS n_rows, -avg(lp) AS log_loss, avg(hit) AS accuracy FROM s GROUP BY model)
SELECT model, n_rows, log_loss, accuracy, CAST(rank() OVER (ORDER BY log_loss) AS INTEGER) AS rank FROM m
