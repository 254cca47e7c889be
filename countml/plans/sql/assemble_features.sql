SELECT id, [CAST(feat_1 AS DOUBLE), CAST(feat_2 AS DOUBLE), CAST(feat_3 AS DOUBLE), CAST(feat_4 AS DOUBLE), CAST(feat_5 AS DOUBLE), CAST(feat_6 AS DOUBLE), CAST(feat_7 AS DOUBLE), CAST(feat_8 AS DOUBLE), CAST(feat_9 AS DOUBLE), CAST(feat_10 AS DOUBLE), CAST(feat_11 AS DOUBLE), CAST(feat_12 AS DOUBLE), CAST(feat_13 AS DOUBLE), CAST(feat_14 AS DOUBLE), CAST(feat_15 AS DOUBLE), CAST(feat_16 AS DOUBLE), CAST(feat_17 AS DOUBLE), CAST(feat_18 AS DOUBLE), CAST(feat_19 AS DOUBLE), CAST(feat_20 AS DOUBLE), CAST(feat_21 AS DOUBLE), CAST(feat_22 AS DOUBLE), CAST(feat_23 AS DOUBLE), CAST(feat_24 AS DOUBLE), CAST(feat_25 AS DOUBLE), CAST(feat_26 AS DOUBLE), CAST(feat_27 AS DOUBLE), CAST(feat_28 AS DOUBLE), CAST(feat_29 AS DOUBLE), CAST(feat_30 AS DOUBLE), CAST(feat_31 AS DOUBLE), CAST(feat_32 AS DOUBLE), CAST(feat_33 AS DOUBLE), CAST(feat_34 AS DOUBLE), CAST(feat_35 AS DOUBLE), CAST(feat_36 AS DOUBLE), CAST(feat_37 AS DOUBLE), CAST(feat_38 AS DOUBLE), CAST(feat_39 AS DOUBLE), CAST(feat_40 AS DOUBLE), CAST(feat_41 AS DOUBLE), CAST(feat_42 AS DOUBLE), CAST(feat_43 AS DOUBLE), CAST(feat_44 AS DOUBLE), CAST(feat_45 AS DOUBLE), CAST(feat_46 AS DOUBLE), CAST(feat_47 AS DOUBLE), CAST(feat_48 AS DOUBLE), CAST(feat_49 AS DOUBLE), CAST(feat_50 AS DOUBLE), CAST(feat_51 AS DOUBLE), CAST(feat_52 AS DOUBLE), CAST(feat_53 AS DOUBLE), CAST(feat_54 AS DOUBLE), CAST(feat_55 AS DOUBLE), CAST(feat_56 AS DOUBLE), CAST(feat_57 AS DOUBLE), CAST(feat_58 AS DOUBLE), CAST(feat_59 AS DOUBLE), CAST(feat_60 AS DOUBLE), CAST(feat_61 AS DOUBLE), CAST(feat_62 AS DOUBLE), CAST(feat_63 AS DOUBLE), CAST(feat_64 AS DOUBLE), CAST(feat_65 AS DOUBLE), CAST(feat_66 AS DOUBLE), CAST(feat_67 AS DOUBLE), CAST(feat_68 AS DOUBLE), CAST(feat_69 AS DOUBLE), CAST(feat_70 AS DOUBLE), CAST(feat_71 AS DOUBLE), CAST(feat_72 AS DOUBLE), CAST(feat_73 AS DOUBLE), CAST(feat_74 AS DOUBLE), CAST(feat_75 AS DOUBLE), CAST(feat_76 AS DOUBLE), CAST(feat_77 AS DOUBLE), CAST(feat_78 AS DOUBLE), CAST(feat_79 AS DOUBLE), CAST(feat_80 AS DOUBLE), CAST(feat_81 AS DOUBLE), CAST(feat_82 AS DOUBLE), CAST(feat_83 AS DOUBLE), CAST(feat_84 AS DOUBLE), CAST(feat_85 AS DOUBLE), CAST(feat_86 AS DOUBLE), CAST(feat_87 AS DOUBLE), CAST(feat_88 AS DOUBLE), CAST(feat_89 AS DOUBLE), CAST(feat_90 AS DOUBLE), CAST(feat_91 AS DOUBLE), CAST(feat_92 AS DOUBLE), CAST(feat_93 AS DOUBLE)] AS features
FROM (SELECT DISTINCT id, feat_1, feat_2, feat_3, feat_4, feat_5, feat_6, feat_7, feat_8, feat_9, feat_10, feat_11, feat_12, feat_13, feat_14, feat_15, feat_16, feat_17, feat_18, feat_19, feat_20, feat_21, feat_22, feat_23, feat_24, feat_25, feat_26, feat_27, feat_28, feat_29, feat_30, feat_31, feat_32, feat_33, feat_34, feat_35, feat_36, feat_37, feat_38, feat_39, feat_40, feat_41, feat_42, feat_43, feat_44, feat_45, feat_46, feat_47, feat_48, feat_49, feat_50, feat_51, feat_52, feat_53, feat_54, feat_55, feat_56, feat_57, feat_58, feat_59, feat_60, feat_61, feat_62, feat_63, feat_64, feat_65, feat_66, feat_67, feat_68, feat_69, feat_70, feat_71, feat_72, feat_73, feat_74, feat_75, feat_76, feat_77, feat_78, feat_79, feat_80, feat_81, feat_82, feat_83, feat_84, feat_85, feat_86, feat_87, feat_88, feat_89, feat_90, feat_91, feat_92, feat_93 FROM test_counts WHERE feat_1 IS NOT NULL AND feat_2 IS NOT NULL AND feat_3 IS NOT NULL AND feat_4 IS NOT NULL AND feat_5 IS NOT NULL AND feat_6 IS NOT NULL AND feat_7 IS NOT NULL AND feat_8 IS NOT NULL AND feat_9 IS NOT NULL AND feat_10 IS NOT NULL AND feat_11 IS NOT NULL AND feat_12 IS NOT NULL AND feat_13 IS NOT NULL AND feat_14 IS NOT NULL AND feat_15 IS NOT NULL AND feat_16 IS NOT NULL AND feat_17 IS NOT NULL AND feat_18 IS NOT NULL AND feat_19 IS NOT NULL AND feat_20 IS NOT NULL AND feat_21 IS NOT NULL AND feat_22 IS NOT NULL AND feat_23 IS NOT NULL AND feat_24 IS NOT NULL AND feat_25 IS NOT NULL AND feat_26 IS NOT NULL AND feat_27 IS NOT NULL AND feat_28 IS NOT NULL AND feat_29 IS NOT NULL AND feat_30 IS NOT NULL AND feat_31 IS NOT NULL AND feat_32 IS NOT NULL AND feat_33 IS NOT NULL AND feat_34 IS NOT NULL AND feat_35 IS NOT NULL AND feat_36 IS NOT NULL AND feat_37 IS NOT NULL AND feat_38 IS NOT NULL AND feat_39 IS NOT NULL AND feat_40 IS NOT NULL AND feat_41 IS NOT NULL AND feat_42 IS NOT NULL AND feat_43 IS NOT NULL AND feat_44 IS NOT NULL AND feat_45 IS NOT NULL AND feat_46 IS NOT NULL AND feat_47 IS NOT NULL AND feat_48 IS NOT NULL AND feat_49 IS NOT NULL AND feat_50 IS NOT NULL AND feat_51 IS NOT NULL AND feat_52 IS NOT NULL AND feat_53 IS NOT NULL AND feat_54 IS NOT NULL AND feat_55 IS NOT NULL AND feat_56 IS NOT NULL AND feat_57 IS NOT NULL AND feat_58 IS NOT NULL AND feat_59 IS NOT NULL AND feat_60 IS NOT NULL AND feat_61 IS NOT NULL AND feat_62 IS NOT NULL AND feat_63 IS NOT NULL AND feat_64 IS NOT NULL AND feat_65 IS NOT NULL AND feat_66 IS NOT NULL AND feat_67 IS NOT NULL AND feat_68 IS NOT NULL AND feat_69 IS NOT NULL AND feat_70 IS NOT NULL AND feat_71 IS NOT NULL AND feat_72 IS NOT NULL AND feat_73 IS NOT NULL AND feat_74 IS NOT NULL AND feat_75 IS NOT NULL AND feat_76 IS NOT NULL AND feat_77 IS NOT NULL AND feat_78 IS NOT NULL AND feat_79 IS NOT NULL AND feat_80 IS NOT NULL AND feat_81 IS NOT NULL AND feat_82 IS NOT NULL AND feat_83 IS NOT NULL AND feat_84 IS NOT NULL AND feat_85 IS NOT NULL AND feat_86 IS NOT NULL AND feat_87 IS NOT NULL AND feat_88 IS NOT NULL AND feat_89 IS NOT NULL AND feat_90 IS NOT NULL AND feat_91 IS NOT NULL AND feat_92 IS NOT NULL AND feat_93 IS NOT NULL)
