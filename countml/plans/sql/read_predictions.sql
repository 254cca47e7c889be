SELECT model, id, [Class_1, Class_2, Class_3, Class_4, Class_5, Class_6, Class_7, Class_8, Class_9] AS probs, written_at FROM predictions WHERE Class_1 IS NOT NULL AND Class_2 IS NOT NULL AND Class_3 IS NOT NULL AND Class_4 IS NOT NULL AND Class_5 IS NOT NULL AND Class_6 IS NOT NULL AND Class_7 IS NOT NULL AND Class_8 IS NOT NULL AND Class_9 IS NOT NULL
