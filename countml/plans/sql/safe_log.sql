SELECT model, id, written_at, CASE WHEN Class_1 IS NOT NULL THEN least(greatest(ln(greatest(Class_1, 1e-15)), -500.0), 500.0) END AS Class_1, CASE WHEN Class_2 IS NOT NULL THEN least(greatest(ln(greatest(Class_2, 1e-15)), -500.0), 500.0) END AS Class_2, CASE WHEN Class_3 IS NOT NULL THEN least(greatest(ln(greatest(Class_3, 1e-15)), -500.0), 500.0) END AS Class_3, CASE WHEN Class_4 IS NOT NULL THEN least(greatest(ln(greatest(Class_4, 1e-15)), -500.0), 500.0) END AS Class_4, CASE WHEN Class_5 IS NOT NULL THEN least(greatest(ln(greatest(Class_5, 1e-15)), -500.0), 500.0) END AS Class_5, CASE WHEN Class_6 IS NOT NULL THEN least(greatest(ln(greatest(Class_6, 1e-15)), -500.0), 500.0) END AS Class_6, CASE WHEN Class_7 IS NOT NULL THEN least(greatest(ln(greatest(Class_7, 1e-15)), -500.0), 500.0) END AS Class_7, CASE WHEN Class_8 IS NOT NULL THEN least(greatest(ln(greatest(Class_8, 1e-15)), -500.0), 500.0) END AS Class_8, CASE WHEN Class_9 IS NOT NULL THEN least(greatest(ln(greatest(Class_9, 1e-15)), -500.0), 500.0) END AS Class_9 FROM predictions
