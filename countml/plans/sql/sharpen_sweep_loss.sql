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
SELECT model, 0.5 AS exponent, count(*) AS n_rows, -avg(ln(least(greatest(list_extract([g1, g2, g3, g4, g5, g6, g7, g8, g9], label_idx + 1) / (g1 + g2 + g3 + g4 + g5 + g6 + g7 + g8 + g9), 1e-15), 1 - 1e-15))) AS log_loss FROM (SELECT model, label_idx, greatest(q1, 1e-15) AS g1, greatest(q2, 1e-15) AS g2, greatest(q3, 1e-15) AS g3, greatest(q4, 1e-15) AS g4, greatest(q5, 1e-15) AS g5, greatest(q6, 1e-15) AS g6, greatest(q7, 1e-15) AS g7, greatest(q8, 1e-15) AS g8, greatest(q9, 1e-15) AS g9 FROM (SELECT model, label_idx, pow(p1, 0.5) AS q1, pow(p2, 0.5) AS q2, pow(p3, 0.5) AS q3, pow(p4, 0.5) AS q4, pow(p5, 0.5) AS q5, pow(p6, 0.5) AS q6, pow(p7, 0.5) AS q7, pow(p8, 0.5) AS q8, pow(p9, 0.5) AS q9 FROM nrm)) GROUP BY model
UNION ALL
SELECT model, 0.75 AS exponent, count(*) AS n_rows, -avg(ln(least(greatest(list_extract([g1, g2, g3, g4, g5, g6, g7, g8, g9], label_idx + 1) / (g1 + g2 + g3 + g4 + g5 + g6 + g7 + g8 + g9), 1e-15), 1 - 1e-15))) AS log_loss FROM (SELECT model, label_idx, greatest(q1, 1e-15) AS g1, greatest(q2, 1e-15) AS g2, greatest(q3, 1e-15) AS g3, greatest(q4, 1e-15) AS g4, greatest(q5, 1e-15) AS g5, greatest(q6, 1e-15) AS g6, greatest(q7, 1e-15) AS g7, greatest(q8, 1e-15) AS g8, greatest(q9, 1e-15) AS g9 FROM (SELECT model, label_idx, pow(p1, 0.75) AS q1, pow(p2, 0.75) AS q2, pow(p3, 0.75) AS q3, pow(p4, 0.75) AS q4, pow(p5, 0.75) AS q5, pow(p6, 0.75) AS q6, pow(p7, 0.75) AS q7, pow(p8, 0.75) AS q8, pow(p9, 0.75) AS q9 FROM nrm)) GROUP BY model
UNION ALL
SELECT model, 1.0 AS exponent, count(*) AS n_rows, -avg(ln(least(greatest(list_extract([g1, g2, g3, g4, g5, g6, g7, g8, g9], label_idx + 1) / (g1 + g2 + g3 + g4 + g5 + g6 + g7 + g8 + g9), 1e-15), 1 - 1e-15))) AS log_loss FROM (SELECT model, label_idx, greatest(q1, 1e-15) AS g1, greatest(q2, 1e-15) AS g2, greatest(q3, 1e-15) AS g3, greatest(q4, 1e-15) AS g4, greatest(q5, 1e-15) AS g5, greatest(q6, 1e-15) AS g6, greatest(q7, 1e-15) AS g7, greatest(q8, 1e-15) AS g8, greatest(q9, 1e-15) AS g9 FROM (SELECT model, label_idx, pow(p1, 1.0) AS q1, pow(p2, 1.0) AS q2, pow(p3, 1.0) AS q3, pow(p4, 1.0) AS q4, pow(p5, 1.0) AS q5, pow(p6, 1.0) AS q6, pow(p7, 1.0) AS q7, pow(p8, 1.0) AS q8, pow(p9, 1.0) AS q9 FROM nrm)) GROUP BY model
UNION ALL
SELECT model, 1.5 AS exponent, count(*) AS n_rows, -avg(ln(least(greatest(list_extract([g1, g2, g3, g4, g5, g6, g7, g8, g9], label_idx + 1) / (g1 + g2 + g3 + g4 + g5 + g6 + g7 + g8 + g9), 1e-15), 1 - 1e-15))) AS log_loss FROM (SELECT model, label_idx, greatest(q1, 1e-15) AS g1, greatest(q2, 1e-15) AS g2, greatest(q3, 1e-15) AS g3, greatest(q4, 1e-15) AS g4, greatest(q5, 1e-15) AS g5, greatest(q6, 1e-15) AS g6, greatest(q7, 1e-15) AS g7, greatest(q8, 1e-15) AS g8, greatest(q9, 1e-15) AS g9 FROM (SELECT model, label_idx, pow(p1, 1.5) AS q1, pow(p2, 1.5) AS q2, pow(p3, 1.5) AS q3, pow(p4, 1.5) AS q4, pow(p5, 1.5) AS q5, pow(p6, 1.5) AS q6, pow(p7, 1.5) AS q7, pow(p8, 1.5) AS q8, pow(p9, 1.5) AS q9 FROM nrm)) GROUP BY model
UNION ALL
SELECT model, 2.0 AS exponent, count(*) AS n_rows, -avg(ln(least(greatest(list_extract([g1, g2, g3, g4, g5, g6, g7, g8, g9], label_idx + 1) / (g1 + g2 + g3 + g4 + g5 + g6 + g7 + g8 + g9), 1e-15), 1 - 1e-15))) AS log_loss FROM (SELECT model, label_idx, greatest(q1, 1e-15) AS g1, greatest(q2, 1e-15) AS g2, greatest(q3, 1e-15) AS g3, greatest(q4, 1e-15) AS g4, greatest(q5, 1e-15) AS g5, greatest(q6, 1e-15) AS g6, greatest(q7, 1e-15) AS g7, greatest(q8, 1e-15) AS g8, greatest(q9, 1e-15) AS g9 FROM (SELECT model, label_idx, pow(p1, 2.0) AS q1, pow(p2, 2.0) AS q2, pow(p3, 2.0) AS q3, pow(p4, 2.0) AS q4, pow(p5, 2.0) AS q5, pow(p6, 2.0) AS q6, pow(p7, 2.0) AS q7, pow(p8, 2.0) AS q8, pow(p9, 2.0) AS q9 FROM nrm)) GROUP BY model
UNION ALL
SELECT model, 3.0 AS exponent, count(*) AS n_rows, -avg(ln(least(greatest(list_extract([g1, g2, g3, g4, g5, g6, g7, g8, g9], label_idx + 1) / (g1 + g2 + g3 + g4 + g5 + g6 + g7 + g8 + g9), 1e-15), 1 - 1e-15))) AS log_loss FROM (SELECT model, label_idx, greatest(q1, 1e-15) AS g1, greatest(q2, 1e-15) AS g2, greatest(q3, 1e-15) AS g3, greatest(q4, 1e-15) AS g4, greatest(q5, 1e-15) AS g5, greatest(q6, 1e-15) AS g6, greatest(q7, 1e-15) AS g7, greatest(q8, 1e-15) AS g8, greatest(q9, 1e-15) AS g9 FROM (SELECT model, label_idx, pow(p1, 3.0) AS q1, pow(p2, 3.0) AS q2, pow(p3, 3.0) AS q3, pow(p4, 3.0) AS q4, pow(p5, 3.0) AS q5, pow(p6, 3.0) AS q6, pow(p7, 3.0) AS q7, pow(p8, 3.0) AS q8, pow(p9, 3.0) AS q9 FROM nrm)) GROUP BY model
