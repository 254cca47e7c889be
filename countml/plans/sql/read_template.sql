SELECT CAST(generate_subscripts(['Class_1', 'Class_2', 'Class_3', 'Class_4', 'Class_5', 'Class_6', 'Class_7', 'Class_8', 'Class_9'], 1) - 1 AS INTEGER) AS position, unnest(['Class_1', 'Class_2', 'Class_3', 'Class_4', 'Class_5', 'Class_6', 'Class_7', 'Class_8', 'Class_9']) AS class,
    (SELECT count(DISTINCT id) FROM submission_template) AS n_ids, true AS sorted
