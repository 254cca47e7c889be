WITH tpl AS (SELECT unnest(['Class_1', 'Class_2', 'Class_3', 'Class_4', 'Class_5', 'Class_6', 'Class_7', 'Class_8', 'Class_9']) AS class, CAST(generate_subscripts(['Class_1', 'Class_2', 'Class_3', 'Class_4', 'Class_5', 'Class_6', 'Class_7', 'Class_8', 'Class_9'], 1) - 1 AS INTEGER) AS position),
obs AS (SELECT target AS class, count(*) AS n FROM train_counts WHERE target IS NOT NULL GROUP BY target)
SELECT coalesce(tpl.class, obs.class) AS class, tpl.position, coalesce(obs.n, 0) AS n_rows,
    CASE WHEN tpl.class IS NOT NULL AND obs.class IS NOT NULL THEN 'ok'
         WHEN tpl.class IS NOT NULL THEN 'unobserved' ELSE 'unknown' END AS status,
    true AS template_sorted
FROM tpl FULL OUTER JOIN obs ON tpl.class = obs.class
