SELECT model, id, written_at, CASE WHEN Class_1 IS NOT NULL THEN least(greatest(Class_1, 0.0), 1.0) END AS Class_1, CASE WHEN Class_2 IS NOT NULL THEN least(greatest(Class_2, 0.0), 1.0) END AS Class_2, CASE WHEN Class_3 IS NOT NULL THEN least(greatest(Class_3, 0.0), 1.0) END AS Class_3, CASE WHEN Class_4 IS NOT NULL THEN least(greatest(Class_4, 0.0), 1.0) END AS Class_4, CASE WHEN Class_5 IS NOT NULL THEN least(greatest(Class_5, 0.0), 1.0) END AS Class_5, CASE WHEN Class_6 IS NOT NULL THEN least(greatest(Class_6, 0.0), 1.0) END AS Class_6, CASE WHEN Class_7 IS NOT NULL THEN least(greatest(Class_7, 0.0), 1.0) END AS Class_7, CASE WHEN Class_8 IS NOT NULL THEN least(greatest(Class_8, 0.0), 1.0) END AS Class_8, CASE WHEN Class_9 IS NOT NULL THEN least(greatest(Class_9, 0.0), 1.0) END AS Class_9 FROM predictions
