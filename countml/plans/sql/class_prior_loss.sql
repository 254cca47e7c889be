WITH truth AS (
    SELECT id, min(target) AS label, list_position(['Class_1', 'Class_2', 'Class_3', 'Class_4', 'Class_5', 'Class_6', 'Class_7', 'Class_8', 'Class_9'], min(target)) - 1 AS label_idx
    FROM train_counts WHERE target IS NOT NULL GROUP BY id
    HAVING count(DISTINCT target) = 1 AND min(target) IN ('Class_1', 'Class_2', 'Class_3', 'Class_4', 'Class_5', 'Class_6', 'Class_7', 'Class_8', 'Class_9')),
cls AS (SELECT unnest(['Class_1', 'Class_2', 'Class_3', 'Class_4', 'Class_5', 'Class_6', 'Class_7', 'Class_8', 'Class_9']) AS class),
cnt AS (SELECT label, count(*) AS n FROM truth GROUP BY label),
s AS (SELECT class, coalesce(n, 0) AS n_ids, coalesce(n, 0) / (SELECT count(*) FROM truth) AS share
      FROM cls LEFT JOIN cnt ON cls.class = cnt.label)
SELECT class, n_ids, share,
    -(SELECT sum(CASE WHEN share > 0 THEN share * ln(share) ELSE 0 END) FROM s) AS log_loss
FROM s
