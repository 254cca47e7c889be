WITH tr AS (SELECT DISTINCT id, feat_1, feat_2, feat_3, feat_4, feat_5, feat_6, feat_7, feat_8, feat_9, feat_10, feat_11, feat_12, feat_13, feat_14, feat_15, feat_16, feat_17, feat_18, feat_19, feat_20, feat_21, feat_22, feat_23, feat_24, feat_25, feat_26, feat_27, feat_28, feat_29, feat_30, feat_31, feat_32, feat_33, feat_34, feat_35, feat_36, feat_37, feat_38, feat_39, feat_40, feat_41, feat_42, feat_43, feat_44, feat_45, feat_46, feat_47, feat_48, feat_49, feat_50, feat_51, feat_52, feat_53, feat_54, feat_55, feat_56, feat_57, feat_58, feat_59, feat_60, feat_61, feat_62, feat_63, feat_64, feat_65, feat_66, feat_67, feat_68, feat_69, feat_70, feat_71, feat_72, feat_73, feat_74, feat_75, feat_76, feat_77, feat_78, feat_79, feat_80, feat_81, feat_82, feat_83, feat_84, feat_85, feat_86, feat_87, feat_88, feat_89, feat_90, feat_91, feat_92, feat_93 FROM train_counts WHERE feat_1 IS NOT NULL AND feat_2 IS NOT NULL AND feat_3 IS NOT NULL AND feat_4 IS NOT NULL AND feat_5 IS NOT NULL AND feat_6 IS NOT NULL AND feat_7 IS NOT NULL AND feat_8 IS NOT NULL AND feat_9 IS NOT NULL AND feat_10 IS NOT NULL AND feat_11 IS NOT NULL AND feat_12 IS NOT NULL AND feat_13 IS NOT NULL AND feat_14 IS NOT NULL AND feat_15 IS NOT NULL AND feat_16 IS NOT NULL AND feat_17 IS NOT NULL AND feat_18 IS NOT NULL AND feat_19 IS NOT NULL AND feat_20 IS NOT NULL AND feat_21 IS NOT NULL AND feat_22 IS NOT NULL AND feat_23 IS NOT NULL AND feat_24 IS NOT NULL AND feat_25 IS NOT NULL AND feat_26 IS NOT NULL AND feat_27 IS NOT NULL AND feat_28 IS NOT NULL AND feat_29 IS NOT NULL AND feat_30 IS NOT NULL AND feat_31 IS NOT NULL AND feat_32 IS NOT NULL AND feat_33 IS NOT NULL AND feat_34 IS NOT NULL AND feat_35 IS NOT NULL AND feat_36 IS NOT NULL AND feat_37 IS NOT NULL AND feat_38 IS NOT NULL AND feat_39 IS NOT NULL AND feat_40 IS NOT NULL AND feat_41 IS NOT NULL AND feat_42 IS NOT NULL AND feat_43 IS NOT NULL AND feat_44 IS NOT NULL AND feat_45 IS NOT NULL AND feat_46 IS NOT NULL AND feat_47 IS NOT NULL AND feat_48 IS NOT NULL AND feat_49 IS NOT NULL AND feat_50 IS NOT NULL AND feat_51 IS NOT NULL AND feat_52 IS NOT NULL AND feat_53 IS NOT NULL AND feat_54 IS NOT NULL AND feat_55 IS NOT NULL AND feat_56 IS NOT NULL AND feat_57 IS NOT NULL AND feat_58 IS NOT NULL AND feat_59 IS NOT NULL AND feat_60 IS NOT NULL AND feat_61 IS NOT NULL AND feat_62 IS NOT NULL AND feat_63 IS NOT NULL AND feat_64 IS NOT NULL AND feat_65 IS NOT NULL AND feat_66 IS NOT NULL AND feat_67 IS NOT NULL AND feat_68 IS NOT NULL AND feat_69 IS NOT NULL AND feat_70 IS NOT NULL AND feat_71 IS NOT NULL AND feat_72 IS NOT NULL AND feat_73 IS NOT NULL AND feat_74 IS NOT NULL AND feat_75 IS NOT NULL AND feat_76 IS NOT NULL AND feat_77 IS NOT NULL AND feat_78 IS NOT NULL AND feat_79 IS NOT NULL AND feat_80 IS NOT NULL AND feat_81 IS NOT NULL AND feat_82 IS NOT NULL AND feat_83 IS NOT NULL AND feat_84 IS NOT NULL AND feat_85 IS NOT NULL AND feat_86 IS NOT NULL AND feat_87 IS NOT NULL AND feat_88 IS NOT NULL AND feat_89 IS NOT NULL AND feat_90 IS NOT NULL AND feat_91 IS NOT NULL AND feat_92 IS NOT NULL AND feat_93 IS NOT NULL)
SELECT id, [2.0 * sqrt(feat_1 + 0.375), 2.0 * sqrt(feat_2 + 0.375), 2.0 * sqrt(feat_3 + 0.375), 2.0 * sqrt(feat_4 + 0.375), 2.0 * sqrt(feat_5 + 0.375), 2.0 * sqrt(feat_6 + 0.375), 2.0 * sqrt(feat_7 + 0.375), 2.0 * sqrt(feat_8 + 0.375), 2.0 * sqrt(feat_9 + 0.375), 2.0 * sqrt(feat_10 + 0.375), 2.0 * sqrt(feat_11 + 0.375), 2.0 * sqrt(feat_12 + 0.375), 2.0 * sqrt(feat_13 + 0.375), 2.0 * sqrt(feat_14 + 0.375), 2.0 * sqrt(feat_15 + 0.375), 2.0 * sqrt(feat_16 + 0.375), 2.0 * sqrt(feat_17 + 0.375), 2.0 * sqrt(feat_18 + 0.375), 2.0 * sqrt(feat_19 + 0.375), 2.0 * sqrt(feat_20 + 0.375), 2.0 * sqrt(feat_21 + 0.375), 2.0 * sqrt(feat_22 + 0.375), 2.0 * sqrt(feat_23 + 0.375), 2.0 * sqrt(feat_24 + 0.375), 2.0 * sqrt(feat_25 + 0.375), 2.0 * sqrt(feat_26 + 0.375), 2.0 * sqrt(feat_27 + 0.375), 2.0 * sqrt(feat_28 + 0.375), 2.0 * sqrt(feat_29 + 0.375), 2.0 * sqrt(feat_30 + 0.375), 2.0 * sqrt(feat_31 + 0.375), 2.0 * sqrt(feat_32 + 0.375), 2.0 * sqrt(feat_33 + 0.375), 2.0 * sqrt(feat_34 + 0.375), 2.0 * sqrt(feat_35 + 0.375), 2.0 * sqrt(feat_36 + 0.375), 2.0 * sqrt(feat_37 + 0.375), 2.0 * sqrt(feat_38 + 0.375), 2.0 * sqrt(feat_39 + 0.375), 2.0 * sqrt(feat_40 + 0.375), 2.0 * sqrt(feat_41 + 0.375), 2.0 * sqrt(feat_42 + 0.375), 2.0 * sqrt(feat_43 + 0.375), 2.0 * sqrt(feat_44 + 0.375), 2.0 * sqrt(feat_45 + 0.375), 2.0 * sqrt(feat_46 + 0.375), 2.0 * sqrt(feat_47 + 0.375), 2.0 * sqrt(feat_48 + 0.375), 2.0 * sqrt(feat_49 + 0.375), 2.0 * sqrt(feat_50 + 0.375), 2.0 * sqrt(feat_51 + 0.375), 2.0 * sqrt(feat_52 + 0.375), 2.0 * sqrt(feat_53 + 0.375), 2.0 * sqrt(feat_54 + 0.375), 2.0 * sqrt(feat_55 + 0.375), 2.0 * sqrt(feat_56 + 0.375), 2.0 * sqrt(feat_57 + 0.375), 2.0 * sqrt(feat_58 + 0.375), 2.0 * sqrt(feat_59 + 0.375), 2.0 * sqrt(feat_60 + 0.375), 2.0 * sqrt(feat_61 + 0.375), 2.0 * sqrt(feat_62 + 0.375), 2.0 * sqrt(feat_63 + 0.375), 2.0 * sqrt(feat_64 + 0.375), 2.0 * sqrt(feat_65 + 0.375), 2.0 * sqrt(feat_66 + 0.375), 2.0 * sqrt(feat_67 + 0.375), 2.0 * sqrt(feat_68 + 0.375), 2.0 * sqrt(feat_69 + 0.375), 2.0 * sqrt(feat_70 + 0.375), 2.0 * sqrt(feat_71 + 0.375), 2.0 * sqrt(feat_72 + 0.375), 2.0 * sqrt(feat_73 + 0.375), 2.0 * sqrt(feat_74 + 0.375), 2.0 * sqrt(feat_75 + 0.375), 2.0 * sqrt(feat_76 + 0.375), 2.0 * sqrt(feat_77 + 0.375), 2.0 * sqrt(feat_78 + 0.375), 2.0 * sqrt(feat_79 + 0.375), 2.0 * sqrt(feat_80 + 0.375), 2.0 * sqrt(feat_81 + 0.375), 2.0 * sqrt(feat_82 + 0.375), 2.0 * sqrt(feat_83 + 0.375), 2.0 * sqrt(feat_84 + 0.375), 2.0 * sqrt(feat_85 + 0.375), 2.0 * sqrt(feat_86 + 0.375), 2.0 * sqrt(feat_87 + 0.375), 2.0 * sqrt(feat_88 + 0.375), 2.0 * sqrt(feat_89 + 0.375), 2.0 * sqrt(feat_90 + 0.375), 2.0 * sqrt(feat_91 + 0.375), 2.0 * sqrt(feat_92 + 0.375), 2.0 * sqrt(feat_93 + 0.375)] AS features FROM tr
