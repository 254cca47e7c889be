WITH truth AS (
    SELECT id, min(target) AS label, list_position(['Class_1', 'Class_2', 'Class_3', 'Class_4', 'Class_5', 'Class_6', 'Class_7', 'Class_8', 'Class_9'], min(target)) - 1 AS label_idx
    FROM train_counts WHERE target IS NOT NULL GROUP BY id
    HAVING count(DISTINCT target) = 1 AND min(target) IN ('Class_1', 'Class_2', 'Class_3', 'Class_4', 'Class_5', 'Class_6', 'Class_7', 'Class_8', 'Class_9'))
SELECT id, CASE WHEN label_idx = 0 THEN 1.0 ELSE 0.0 END AS Class_1, CASE WHEN label_idx = 1 THEN 1.0 ELSE 0.0 END AS Class_2, CASE WHEN label_idx = 2 THEN 1.0 ELSE 0.0 END AS Class_3, CASE WHEN label_idx = 3 THEN 1.0 ELSE 0.0 END AS Class_4, CASE WHEN label_idx = 4 THEN 1.0 ELSE 0.0 END AS Class_5, CASE WHEN label_idx = 5 THEN 1.0 ELSE 0.0 END AS Class_6, CASE WHEN label_idx = 6 THEN 1.0 ELSE 0.0 END AS Class_7, CASE WHEN label_idx = 7 THEN 1.0 ELSE 0.0 END AS Class_8, CASE WHEN label_idx = 8 THEN 1.0 ELSE 0.0 END AS Class_9 FROM truth
