WITH tr AS (SELECT DISTINCT id, feat_1, feat_2, feat_3, feat_4, feat_5, feat_6, feat_7, feat_8, feat_9, feat_10, feat_11, feat_12, feat_13, feat_14, feat_15, feat_16, feat_17, feat_18, feat_19, feat_20, feat_21, feat_22, feat_23, feat_24, feat_25, feat_26, feat_27, feat_28, feat_29, feat_30, feat_31, feat_32, feat_33, feat_34, feat_35, feat_36, feat_37, feat_38, feat_39, feat_40, feat_41, feat_42, feat_43, feat_44, feat_45, feat_46, feat_47, feat_48, feat_49, feat_50, feat_51, feat_52, feat_53, feat_54, feat_55, feat_56, feat_57, feat_58, feat_59, feat_60, feat_61, feat_62, feat_63, feat_64, feat_65, feat_66, feat_67, feat_68, feat_69, feat_70, feat_71, feat_72, feat_73, feat_74, feat_75, feat_76, feat_77, feat_78, feat_79, feat_80, feat_81, feat_82, feat_83, feat_84, feat_85, feat_86, feat_87, feat_88, feat_89, feat_90, feat_91, feat_92, feat_93 FROM train_counts WHERE feat_1 IS NOT NULL AND feat_2 IS NOT NULL AND feat_3 IS NOT NULL AND feat_4 IS NOT NULL AND feat_5 IS NOT NULL AND feat_6 IS NOT NULL AND feat_7 IS NOT NULL AND feat_8 IS NOT NULL AND feat_9 IS NOT NULL AND feat_10 IS NOT NULL AND feat_11 IS NOT NULL AND feat_12 IS NOT NULL AND feat_13 IS NOT NULL AND feat_14 IS NOT NULL AND feat_15 IS NOT NULL AND feat_16 IS NOT NULL AND feat_17 IS NOT NULL AND feat_18 IS NOT NULL AND feat_19 IS NOT NULL AND feat_20 IS NOT NULL AND feat_21 IS NOT NULL AND feat_22 IS NOT NULL AND feat_23 IS NOT NULL AND feat_24 IS NOT NULL AND feat_25 IS NOT NULL AND feat_26 IS NOT NULL AND feat_27 IS NOT NULL AND feat_28 IS NOT NULL AND feat_29 IS NOT NULL AND feat_30 IS NOT NULL AND feat_31 IS NOT NULL AND feat_32 IS NOT NULL AND feat_33 IS NOT NULL AND feat_34 IS NOT NULL AND feat_35 IS NOT NULL AND feat_36 IS NOT NULL AND feat_37 IS NOT NULL AND feat_38 IS NOT NULL AND feat_39 IS NOT NULL AND feat_40 IS NOT NULL AND feat_41 IS NOT NULL AND feat_42 IS NOT NULL AND feat_43 IS NOT NULL AND feat_44 IS NOT NULL AND feat_45 IS NOT NULL AND feat_46 IS NOT NULL AND feat_47 IS NOT NULL AND feat_48 IS NOT NULL AND feat_49 IS NOT NULL AND feat_50 IS NOT NULL AND feat_51 IS NOT NULL AND feat_52 IS NOT NULL AND feat_53 IS NOT NULL AND feat_54 IS NOT NULL AND feat_55 IS NOT NULL AND feat_56 IS NOT NULL AND feat_57 IS NOT NULL AND feat_58 IS NOT NULL AND feat_59 IS NOT NULL AND feat_60 IS NOT NULL AND feat_61 IS NOT NULL AND feat_62 IS NOT NULL AND feat_63 IS NOT NULL AND feat_64 IS NOT NULL AND feat_65 IS NOT NULL AND feat_66 IS NOT NULL AND feat_67 IS NOT NULL AND feat_68 IS NOT NULL AND feat_69 IS NOT NULL AND feat_70 IS NOT NULL AND feat_71 IS NOT NULL AND feat_72 IS NOT NULL AND feat_73 IS NOT NULL AND feat_74 IS NOT NULL AND feat_75 IS NOT NULL AND feat_76 IS NOT NULL AND feat_77 IS NOT NULL AND feat_78 IS NOT NULL AND feat_79 IS NOT NULL AND feat_80 IS NOT NULL AND feat_81 IS NOT NULL AND feat_82 IS NOT NULL AND feat_83 IS NOT NULL AND feat_84 IS NOT NULL AND feat_85 IS NOT NULL AND feat_86 IS NOT NULL AND feat_87 IS NOT NULL AND feat_88 IS NOT NULL AND feat_89 IS NOT NULL AND feat_90 IS NOT NULL AND feat_91 IS NOT NULL AND feat_92 IS NOT NULL AND feat_93 IS NOT NULL),
agg AS (SELECT count(*) AS n, count(*) FILTER (WHERE feat_1 > 0) AS feat_1, count(*) FILTER (WHERE feat_2 > 0) AS feat_2, count(*) FILTER (WHERE feat_3 > 0) AS feat_3, count(*) FILTER (WHERE feat_4 > 0) AS feat_4, count(*) FILTER (WHERE feat_5 > 0) AS feat_5, count(*) FILTER (WHERE feat_6 > 0) AS feat_6, count(*) FILTER (WHERE feat_7 > 0) AS feat_7, count(*) FILTER (WHERE feat_8 > 0) AS feat_8, count(*) FILTER (WHERE feat_9 > 0) AS feat_9, count(*) FILTER (WHERE feat_10 > 0) AS feat_10, count(*) FILTER (WHERE feat_11 > 0) AS feat_11, count(*) FILTER (WHERE feat_12 > 0) AS feat_12, count(*) FILTER (WHERE feat_13 > 0) AS feat_13, count(*) FILTER (WHERE feat_14 > 0) AS feat_14, count(*) FILTER (WHERE feat_15 > 0) AS feat_15, count(*) FILTER (WHERE feat_16 > 0) AS feat_16, count(*) FILTER (WHERE feat_17 > 0) AS feat_17, count(*) FILTER (WHERE feat_18 > 0) AS feat_18, count(*) FILTER (WHERE feat_19 > 0) AS feat_19, count(*) FILTER (WHERE feat_20 > 0) AS feat_20, count(*) FILTER (WHERE feat_21 > 0) AS feat_21, count(*) FILTER (WHERE feat_22 > 0) AS feat_22, count(*) FILTER (WHERE feat_23 > 0) AS feat_23, count(*) FILTER (WHERE feat_24 > 0) AS feat_24, count(*) FILTER (WHERE feat_25 > 0) AS feat_25, count(*) FILTER (WHERE feat_26 > 0) AS feat_26, count(*) FILTER (WHERE feat_27 > 0) AS feat_27, count(*) FILTER (WHERE feat_28 > 0) AS feat_28, count(*) FILTER (WHERE feat_29 > 0) AS feat_29, count(*) FILTER (WHERE feat_30 > 0) AS feat_30, count(*) FILTER (WHERE feat_31 > 0) AS feat_31, count(*) FILTER (WHERE feat_32 > 0) AS feat_32, count(*) FILTER (WHERE feat_33 > 0) AS feat_33, count(*) FILTER (WHERE feat_34 > 0) AS feat_34, count(*) FILTER (WHERE feat_35 > 0) AS feat_35, count(*) FILTER (WHERE feat_36 > 0) AS feat_36, count(*) FILTER (WHERE feat_37 > 0) AS feat_37, count(*) FILTER (WHERE feat_38 > 0) AS feat_38, count(*) FILTER (WHERE feat_39 > 0) AS feat_39, count(*) FILTER (WHERE feat_40 > 0) AS feat_40, count(*) FILTER (WHERE feat_41 > 0) AS feat_41, count(*) FILTER (WHERE feat_42 > 0) AS feat_42, count(*) FILTER (WHERE feat_43 > 0) AS feat_43, count(*) FILTER (WHERE feat_44 > 0) AS feat_44, count(*) FILTER (WHERE feat_45 > 0) AS feat_45, count(*) FILTER (WHERE feat_46 > 0) AS feat_46, count(*) FILTER (WHERE feat_47 > 0) AS feat_47, count(*) FILTER (WHERE feat_48 > 0) AS feat_48, count(*) FILTER (WHERE feat_49 > 0) AS feat_49, count(*) FILTER (WHERE feat_50 > 0) AS feat_50, count(*) FILTER (WHERE feat_51 > 0) AS feat_51, count(*) FILTER (WHERE feat_52 > 0) AS feat_52, count(*) FILTER (WHERE feat_53 > 0) AS feat_53, count(*) FILTER (WHERE feat_54 > 0) AS feat_54, count(*) FILTER (WHERE feat_55 > 0) AS feat_55, count(*) FILTER (WHERE feat_56 > 0) AS feat_56, count(*) FILTER (WHERE feat_57 > 0) AS feat_57, count(*) FILTER (WHERE feat_58 > 0) AS feat_58, count(*) FILTER (WHERE feat_59 > 0) AS feat_59, count(*) FILTER (WHERE feat_60 > 0) AS feat_60, count(*) FILTER (WHERE feat_61 > 0) AS feat_61, count(*) FILTER (WHERE feat_62 > 0) AS feat_62, count(*) FILTER (WHERE feat_63 > 0) AS feat_63, count(*) FILTER (WHERE feat_64 > 0) AS feat_64, count(*) FILTER (WHERE feat_65 > 0) AS feat_65, count(*) FILTER (WHERE feat_66 > 0) AS feat_66, count(*) FILTER (WHERE feat_67 > 0) AS feat_67, count(*) FILTER (WHERE feat_68 > 0) AS feat_68, count(*) FILTER (WHERE feat_69 > 0) AS feat_69, count(*) FILTER (WHERE feat_70 > 0) AS feat_70, count(*) FILTER (WHERE feat_71 > 0) AS feat_71, count(*) FILTER (WHERE feat_72 > 0) AS feat_72, count(*) FILTER (WHERE feat_73 > 0) AS feat_73, count(*) FILTER (WHERE feat_74 > 0) AS feat_74, count(*) FILTER (WHERE feat_75 > 0) AS feat_75, count(*) FILTER (WHERE feat_76 > 0) AS feat_76, count(*) FILTER (WHERE feat_77 > 0) AS feat_77, count(*) FILTER (WHERE feat_78 > 0) AS feat_78, count(*) FILTER (WHERE feat_79 > 0) AS feat_79, count(*) FILTER (WHERE feat_80 > 0) AS feat_80, count(*) FILTER (WHERE feat_81 > 0) AS feat_81, count(*) FILTER (WHERE feat_82 > 0) AS feat_82, count(*) FILTER (WHERE feat_83 > 0) AS feat_83, count(*) FILTER (WHERE feat_84 > 0) AS feat_84, count(*) FILTER (WHERE feat_85 > 0) AS feat_85, count(*) FILTER (WHERE feat_86 > 0) AS feat_86, count(*) FILTER (WHERE feat_87 > 0) AS feat_87, count(*) FILTER (WHERE feat_88 > 0) AS feat_88, count(*) FILTER (WHERE feat_89 > 0) AS feat_89, count(*) FILTER (WHERE feat_90 > 0) AS feat_90, count(*) FILTER (WHERE feat_91 > 0) AS feat_91, count(*) FILTER (WHERE feat_92 > 0) AS feat_92, count(*) FILTER (WHERE feat_93 > 0) AS feat_93 FROM tr),
u AS (UNPIVOT agg ON feat_1, feat_2, feat_3, feat_4, feat_5, feat_6, feat_7, feat_8, feat_9, feat_10, feat_11, feat_12, feat_13, feat_14, feat_15, feat_16, feat_17, feat_18, feat_19, feat_20, feat_21, feat_22, feat_23, feat_24, feat_25, feat_26, feat_27, feat_28, feat_29, feat_30, feat_31, feat_32, feat_33, feat_34, feat_35, feat_36, feat_37, feat_38, feat_39, feat_40, feat_41, feat_42, feat_43, feat_44, feat_45, feat_46, feat_47, feat_48, feat_49, feat_50, feat_51, feat_52, feat_53, feat_54, feat_55, feat_56, feat_57, feat_58, feat_59, feat_60, feat_61, feat_62, feat_63, feat_64, feat_65, feat_66, feat_67, feat_68, feat_69, feat_70, feat_71, feat_72, feat_73, feat_74, feat_75, feat_76, feat_77, feat_78, feat_79, feat_80, feat_81, feat_82, feat_83, feat_84, feat_85, feat_86, feat_87, feat_88, feat_89, feat_90, feat_91, feat_92, feat_93 INTO NAME col VALUE df)
SELECT col AS column, CAST(substr(col, 6) AS INTEGER) - 1 AS position, n AS n_rows, df,
    ln((1 + n) / (1 + df)) + 1 AS idf
FROM u
