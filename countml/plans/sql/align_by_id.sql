WITH cur AS (
    SELECT model, id, Class_1, Class_2, Class_3, Class_4, Class_5, Class_6, Class_7, Class_8, Class_9, written_at FROM (
        SELECT *, row_number() OVER (PARTITION BY model, id ORDER BY written_at DESC, Class_1 DESC, Class_2 DESC, Class_3 DESC, Class_4 DESC, Class_5 DESC, Class_6 DESC, Class_7 DESC, Class_8 DESC, Class_9 DESC) AS rn
        FROM train_predictions WHERE Class_1 IS NOT NULL AND Class_2 IS NOT NULL AND Class_3 IS NOT NULL AND Class_4 IS NOT NULL AND Class_5 IS NOT NULL AND Class_6 IS NOT NULL AND Class_7 IS NOT NULL AND Class_8 IS NOT NULL AND Class_9 IS NOT NULL) WHERE rn = 1),
truth AS (
    SELECT id, min(target) AS label, list_position(['Class_1', 'Class_2', 'Class_3', 'Class_4', 'Class_5', 'Class_6', 'Class_7', 'Class_8', 'Class_9'], min(target)) - 1 AS label_idx
    FROM train_counts WHERE target IS NOT NULL GROUP BY id
    HAVING count(DISTINCT target) = 1 AND min(target) IN ('Class_1', 'Class_2', 'Class_3', 'Class_4', 'Class_5', 'Class_6', 'Class_7', 'Class_8', 'Class_9'))
SELECT c.model, c.id, t.label, c.Class_1, c.Class_2, c.Class_3, c.Class_4, c.Class_5, c.Class_6, c.Class_7, c.Class_8, c.Class_9 FROM cur c JOIN truth t USING (id)
