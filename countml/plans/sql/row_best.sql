SELECT model, id, written_at, CAST(Class_1 = greatest(Class_1, Class_2, Class_3, Class_4, Class_5, Class_6, Class_7, Class_8, Class_9) AS INTEGER) AS Class_1, CAST(Class_2 = greatest(Class_1, Class_2, Class_3, Class_4, Class_5, Class_6, Class_7, Class_8, Class_9) AS INTEGER) AS Class_2, CAST(Class_3 = greatest(Class_1, Class_2, Class_3, Class_4, Class_5, Class_6, Class_7, Class_8, Class_9) AS INTEGER) AS Class_3, CAST(Class_4 = greatest(Class_1, Class_2, Class_3, Class_4, Class_5, Class_6, Class_7, Class_8, Class_9) AS INTEGER) AS Class_4, CAST(Class_5 = greatest(Class_1, Class_2, Class_3, Class_4, Class_5, Class_6, Class_7, Class_8, Class_9) AS INTEGER) AS Class_5, CAST(Class_6 = greatest(Class_1, Class_2, Class_3, Class_4, Class_5, Class_6, Class_7, Class_8, Class_9) AS INTEGER) AS Class_6, CAST(Class_7 = greatest(Class_1, Class_2, Class_3, Class_4, Class_5, Class_6, Class_7, Class_8, Class_9) AS INTEGER) AS Class_7, CAST(Class_8 = greatest(Class_1, Class_2, Class_3, Class_4, Class_5, Class_6, Class_7, Class_8, Class_9) AS INTEGER) AS Class_8, CAST(Class_9 = greatest(Class_1, Class_2, Class_3, Class_4, Class_5, Class_6, Class_7, Class_8, Class_9) AS INTEGER) AS Class_9
FROM predictions WHERE Class_1 IS NOT NULL AND Class_2 IS NOT NULL AND Class_3 IS NOT NULL AND Class_4 IS NOT NULL AND Class_5 IS NOT NULL AND Class_6 IS NOT NULL AND Class_7 IS NOT NULL AND Class_8 IS NOT NULL AND Class_9 IS NOT NULL
