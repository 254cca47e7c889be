WITH tr AS (SELECT DISTINCT id, feat_1, feat_2, feat_3, feat_4, feat_5, feat_6, feat_7, feat_8, feat_9, feat_10, feat_11, feat_12, feat_13, feat_14, feat_15, feat_16, feat_17, feat_18, feat_19, feat_20, feat_21, feat_22, feat_23, feat_24, feat_25, feat_26, feat_27, feat_28, feat_29, feat_30, feat_31, feat_32, feat_33, feat_34, feat_35, feat_36, feat_37, feat_38, feat_39, feat_40, feat_41, feat_42, feat_43, feat_44, feat_45, feat_46, feat_47, feat_48, feat_49, feat_50, feat_51, feat_52, feat_53, feat_54, feat_55, feat_56, feat_57, feat_58, feat_59, feat_60, feat_61, feat_62, feat_63, feat_64, feat_65, feat_66, feat_67, feat_68, feat_69, feat_70, feat_71, feat_72, feat_73, feat_74, feat_75, feat_76, feat_77, feat_78, feat_79, feat_80, feat_81, feat_82, feat_83, feat_84, feat_85, feat_86, feat_87, feat_88, feat_89, feat_90, feat_91, feat_92, feat_93 FROM train_counts WHERE feat_1 IS NOT NULL AND feat_2 IS NOT NULL AND feat_3 IS NOT NULL AND feat_4 IS NOT NULL AND feat_5 IS NOT NULL AND feat_6 IS NOT NULL AND feat_7 IS NOT NULL AND feat_8 IS NOT NULL AND feat_9 IS NOT NULL AND feat_10 IS NOT NULL AND feat_11 IS NOT NULL AND feat_12 IS NOT NULL AND feat_13 IS NOT NULL AND feat_14 IS NOT NULL AND feat_15 IS NOT NULL AND feat_16 IS NOT NULL AND feat_17 IS NOT NULL AND feat_18 IS NOT NULL AND feat_19 IS NOT NULL AND feat_20 IS NOT NULL AND feat_21 IS NOT NULL AND feat_22 IS NOT NULL AND feat_23 IS NOT NULL AND feat_24 IS NOT NULL AND feat_25 IS NOT NULL AND feat_26 IS NOT NULL AND feat_27 IS NOT NULL AND feat_28 IS NOT NULL AND feat_29 IS NOT NULL AND feat_30 IS NOT NULL AND feat_31 IS NOT NULL AND feat_32 IS NOT NULL AND feat_33 IS NOT NULL AND feat_34 IS NOT NULL AND feat_35 IS NOT NULL AND feat_36 IS NOT NULL AND feat_37 IS NOT NULL AND feat_38 IS NOT NULL AND feat_39 IS NOT NULL AND feat_40 IS NOT NULL AND feat_41 IS NOT NULL AND feat_42 IS NOT NULL AND feat_43 IS NOT NULL AND feat_44 IS NOT NULL AND feat_45 IS NOT NULL AND feat_46 IS NOT NULL AND feat_47 IS NOT NULL AND feat_48 IS NOT NULL AND feat_49 IS NOT NULL AND feat_50 IS NOT NULL AND feat_51 IS NOT NULL AND feat_52 IS NOT NULL AND feat_53 IS NOT NULL AND feat_54 IS NOT NULL AND feat_55 IS NOT NULL AND feat_56 IS NOT NULL AND feat_57 IS NOT NULL AND feat_58 IS NOT NULL AND feat_59 IS NOT NULL AND feat_60 IS NOT NULL AND feat_61 IS NOT NULL AND feat_62 IS NOT NULL AND feat_63 IS NOT NULL AND feat_64 IS NOT NULL AND feat_65 IS NOT NULL AND feat_66 IS NOT NULL AND feat_67 IS NOT NULL AND feat_68 IS NOT NULL AND feat_69 IS NOT NULL AND feat_70 IS NOT NULL AND feat_71 IS NOT NULL AND feat_72 IS NOT NULL AND feat_73 IS NOT NULL AND feat_74 IS NOT NULL AND feat_75 IS NOT NULL AND feat_76 IS NOT NULL AND feat_77 IS NOT NULL AND feat_78 IS NOT NULL AND feat_79 IS NOT NULL AND feat_80 IS NOT NULL AND feat_81 IS NOT NULL AND feat_82 IS NOT NULL AND feat_83 IS NOT NULL AND feat_84 IS NOT NULL AND feat_85 IS NOT NULL AND feat_86 IS NOT NULL AND feat_87 IS NOT NULL AND feat_88 IS NOT NULL AND feat_89 IS NOT NULL AND feat_90 IS NOT NULL AND feat_91 IS NOT NULL AND feat_92 IS NOT NULL AND feat_93 IS NOT NULL),
i AS (SELECT ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_1 > 0))) + 1 AS i1, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_2 > 0))) + 1 AS i2, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_3 > 0))) + 1 AS i3, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_4 > 0))) + 1 AS i4, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_5 > 0))) + 1 AS i5, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_6 > 0))) + 1 AS i6, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_7 > 0))) + 1 AS i7, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_8 > 0))) + 1 AS i8, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_9 > 0))) + 1 AS i9, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_10 > 0))) + 1 AS i10, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_11 > 0))) + 1 AS i11, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_12 > 0))) + 1 AS i12, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_13 > 0))) + 1 AS i13, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_14 > 0))) + 1 AS i14, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_15 > 0))) + 1 AS i15, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_16 > 0))) + 1 AS i16, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_17 > 0))) + 1 AS i17, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_18 > 0))) + 1 AS i18, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_19 > 0))) + 1 AS i19, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_20 > 0))) + 1 AS i20, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_21 > 0))) + 1 AS i21, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_22 > 0))) + 1 AS i22, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_23 > 0))) + 1 AS i23, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_24 > 0))) + 1 AS i24, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_25 > 0))) + 1 AS i25, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_26 > 0))) + 1 AS i26, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_27 > 0))) + 1 AS i27, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_28 > 0))) + 1 AS i28, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_29 > 0))) + 1 AS i29, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_30 > 0))) + 1 AS i30, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_31 > 0))) + 1 AS i31, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_32 > 0))) + 1 AS i32, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_33 > 0))) + 1 AS i33, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_34 > 0))) + 1 AS i34, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_35 > 0))) + 1 AS i35, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_36 > 0))) + 1 AS i36, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_37 > 0))) + 1 AS i37, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_38 > 0))) + 1 AS i38, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_39 > 0))) + 1 AS i39, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_40 > 0))) + 1 AS i40, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_41 > 0))) + 1 AS i41, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_42 > 0))) + 1 AS i42, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_43 > 0))) + 1 AS i43, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_44 > 0))) + 1 AS i44, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_45 > 0))) + 1 AS i45, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_46 > 0))) + 1 AS i46, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_47 > 0))) + 1 AS i47, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_48 > 0))) + 1 AS i48, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_49 > 0))) + 1 AS i49, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_50 > 0))) + 1 AS i50, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_51 > 0))) + 1 AS i51, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_52 > 0))) + 1 AS i52, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_53 > 0))) + 1 AS i53, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_54 > 0))) + 1 AS i54, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_55 > 0))) + 1 AS i55, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_56 > 0))) + 1 AS i56, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_57 > 0))) + 1 AS i57, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_58 > 0))) + 1 AS i58, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_59 > 0))) + 1 AS i59, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_60 > 0))) + 1 AS i60, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_61 > 0))) + 1 AS i61, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_62 > 0))) + 1 AS i62, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_63 > 0))) + 1 AS i63, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_64 > 0))) + 1 AS i64, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_65 > 0))) + 1 AS i65, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_66 > 0))) + 1 AS i66, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_67 > 0))) + 1 AS i67, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_68 > 0))) + 1 AS i68, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_69 > 0))) + 1 AS i69, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_70 > 0))) + 1 AS i70, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_71 > 0))) + 1 AS i71, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_72 > 0))) + 1 AS i72, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_73 > 0))) + 1 AS i73, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_74 > 0))) + 1 AS i74, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_75 > 0))) + 1 AS i75, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_76 > 0))) + 1 AS i76, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_77 > 0))) + 1 AS i77, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_78 > 0))) + 1 AS i78, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_79 > 0))) + 1 AS i79, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_80 > 0))) + 1 AS i80, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_81 > 0))) + 1 AS i81, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_82 > 0))) + 1 AS i82, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_83 > 0))) + 1 AS i83, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_84 > 0))) + 1 AS i84, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_85 > 0))) + 1 AS i85, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_86 > 0))) + 1 AS i86, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_87 > 0))) + 1 AS i87, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_88 > 0))) + 1 AS i88, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_89 > 0))) + 1 AS i89, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_90 > 0))) + 1 AS i90, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_91 > 0))) + 1 AS i91, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_92 > 0))) + 1 AS i92, ln((1 + count(*)) / (1 + count(*) FILTER (WHERE feat_93 > 0))) + 1 AS i93 FROM tr),
w AS (SELECT r.id, CAST(r.feat_1 AS DOUBLE) * i.i1 AS w1, CAST(r.feat_2 AS DOUBLE) * i.i2 AS w2, CAST(r.feat_3 AS DOUBLE) * i.i3 AS w3, CAST(r.feat_4 AS DOUBLE) * i.i4 AS w4, CAST(r.feat_5 AS DOUBLE) * i.i5 AS w5, CAST(r.feat_6 AS DOUBLE) * i.i6 AS w6, CAST(r.feat_7 AS DOUBLE) * i.i7 AS w7, CAST(r.feat_8 AS DOUBLE) * i.i8 AS w8, CAST(r.feat_9 AS DOUBLE) * i.i9 AS w9, CAST(r.feat_10 AS DOUBLE) * i.i10 AS w10, CAST(r.feat_11 AS DOUBLE) * i.i11 AS w11, CAST(r.feat_12 AS DOUBLE) * i.i12 AS w12, CAST(r.feat_13 AS DOUBLE) * i.i13 AS w13, CAST(r.feat_14 AS DOUBLE) * i.i14 AS w14, CAST(r.feat_15 AS DOUBLE) * i.i15 AS w15, CAST(r.feat_16 AS DOUBLE) * i.i16 AS w16, CAST(r.feat_17 AS DOUBLE) * i.i17 AS w17, CAST(r.feat_18 AS DOUBLE) * i.i18 AS w18, CAST(r.feat_19 AS DOUBLE) * i.i19 AS w19, CAST(r.feat_20 AS DOUBLE) * i.i20 AS w20, CAST(r.feat_21 AS DOUBLE) * i.i21 AS w21, CAST(r.feat_22 AS DOUBLE) * i.i22 AS w22, CAST(r.feat_23 AS DOUBLE) * i.i23 AS w23, CAST(r.feat_24 AS DOUBLE) * i.i24 AS w24, CAST(r.feat_25 AS DOUBLE) * i.i25 AS w25, CAST(r.feat_26 AS DOUBLE) * i.i26 AS w26, CAST(r.feat_27 AS DOUBLE) * i.i27 AS w27, CAST(r.feat_28 AS DOUBLE) * i.i28 AS w28, CAST(r.feat_29 AS DOUBLE) * i.i29 AS w29, CAST(r.feat_30 AS DOUBLE) * i.i30 AS w30, CAST(r.feat_31 AS DOUBLE) * i.i31 AS w31, CAST(r.feat_32 AS DOUBLE) * i.i32 AS w32, CAST(r.feat_33 AS DOUBLE) * i.i33 AS w33, CAST(r.feat_34 AS DOUBLE) * i.i34 AS w34, CAST(r.feat_35 AS DOUBLE) * i.i35 AS w35, CAST(r.feat_36 AS DOUBLE) * i.i36 AS w36, CAST(r.feat_37 AS DOUBLE) * i.i37 AS w37, CAST(r.feat_38 AS DOUBLE) * i.i38 AS w38, CAST(r.feat_39 AS DOUBLE) * i.i39 AS w39, CAST(r.feat_40 AS DOUBLE) * i.i40 AS w40, CAST(r.feat_41 AS DOUBLE) * i.i41 AS w41, CAST(r.feat_42 AS DOUBLE) * i.i42 AS w42, CAST(r.feat_43 AS DOUBLE) * i.i43 AS w43, CAST(r.feat_44 AS DOUBLE) * i.i44 AS w44, CAST(r.feat_45 AS DOUBLE) * i.i45 AS w45, CAST(r.feat_46 AS DOUBLE) * i.i46 AS w46, CAST(r.feat_47 AS DOUBLE) * i.i47 AS w47, CAST(r.feat_48 AS DOUBLE) * i.i48 AS w48, CAST(r.feat_49 AS DOUBLE) * i.i49 AS w49, CAST(r.feat_50 AS DOUBLE) * i.i50 AS w50, CAST(r.feat_51 AS DOUBLE) * i.i51 AS w51, CAST(r.feat_52 AS DOUBLE) * i.i52 AS w52, CAST(r.feat_53 AS DOUBLE) * i.i53 AS w53, CAST(r.feat_54 AS DOUBLE) * i.i54 AS w54, CAST(r.feat_55 AS DOUBLE) * i.i55 AS w55, CAST(r.feat_56 AS DOUBLE) * i.i56 AS w56, CAST(r.feat_57 AS DOUBLE) * i.i57 AS w57, CAST(r.feat_58 AS DOUBLE) * i.i58 AS w58, CAST(r.feat_59 AS DOUBLE) * i.i59 AS w59, CAST(r.feat_60 AS DOUBLE) * i.i60 AS w60, CAST(r.feat_61 AS DOUBLE) * i.i61 AS w61, CAST(r.feat_62 AS DOUBLE) * i.i62 AS w62, CAST(r.feat_63 AS DOUBLE) * i.i63 AS w63, CAST(r.feat_64 AS DOUBLE) * i.i64 AS w64, CAST(r.feat_65 AS DOUBLE) * i.i65 AS w65, CAST(r.feat_66 AS DOUBLE) * i.i66 AS w66, CAST(r.feat_67 AS DOUBLE) * i.i67 AS w67, CAST(r.feat_68 AS DOUBLE) * i.i68 AS w68, CAST(r.feat_69 AS DOUBLE) * i.i69 AS w69, CAST(r.feat_70 AS DOUBLE) * i.i70 AS w70, CAST(r.feat_71 AS DOUBLE) * i.i71 AS w71, CAST(r.feat_72 AS DOUBLE) * i.i72 AS w72, CAST(r.feat_73 AS DOUBLE) * i.i73 AS w73, CAST(r.feat_74 AS DOUBLE) * i.i74 AS w74, CAST(r.feat_75 AS DOUBLE) * i.i75 AS w75, CAST(r.feat_76 AS DOUBLE) * i.i76 AS w76, CAST(r.feat_77 AS DOUBLE) * i.i77 AS w77, CAST(r.feat_78 AS DOUBLE) * i.i78 AS w78, CAST(r.feat_79 AS DOUBLE) * i.i79 AS w79, CAST(r.feat_80 AS DOUBLE) * i.i80 AS w80, CAST(r.feat_81 AS DOUBLE) * i.i81 AS w81, CAST(r.feat_82 AS DOUBLE) * i.i82 AS w82, CAST(r.feat_83 AS DOUBLE) * i.i83 AS w83, CAST(r.feat_84 AS DOUBLE) * i.i84 AS w84, CAST(r.feat_85 AS DOUBLE) * i.i85 AS w85, CAST(r.feat_86 AS DOUBLE) * i.i86 AS w86, CAST(r.feat_87 AS DOUBLE) * i.i87 AS w87, CAST(r.feat_88 AS DOUBLE) * i.i88 AS w88, CAST(r.feat_89 AS DOUBLE) * i.i89 AS w89, CAST(r.feat_90 AS DOUBLE) * i.i90 AS w90, CAST(r.feat_91 AS DOUBLE) * i.i91 AS w91, CAST(r.feat_92 AS DOUBLE) * i.i92 AS w92, CAST(r.feat_93 AS DOUBLE) * i.i93 AS w93, sqrt((CAST(r.feat_1 AS DOUBLE) * i.i1) * (CAST(r.feat_1 AS DOUBLE) * i.i1) + (CAST(r.feat_2 AS DOUBLE) * i.i2) * (CAST(r.feat_2 AS DOUBLE) * i.i2) + (CAST(r.feat_3 AS DOUBLE) * i.i3) * (CAST(r.feat_3 AS DOUBLE) * i.i3) + (CAST(r.feat_4 AS DOUBLE) * i.i4) * (CAST(r.feat_4 AS DOUBLE) * i.i4) + (CAST(r.feat_5 AS DOUBLE) * i.i5) * (CAST(r.feat_5 AS DOUBLE) * i.i5) + (CAST(r.feat_6 AS DOUBLE) * i.i6) * (CAST(r.feat_6 AS DOUBLE) * i.i6) + (CAST(r.feat_7 AS DOUBLE) * i.i7) * (CAST(r.feat_7 AS DOUBLE) * i.i7) + (CAST(r.feat_8 AS DOUBLE) * i.i8) * (CAST(r.feat_8 AS DOUBLE) * i.i8) + (CAST(r.feat_9 AS DOUBLE) * i.i9) * (CAST(r.feat_9 AS DOUBLE) * i.i9) + (CAST(r.feat_10 AS DOUBLE) * i.i10) * (CAST(r.feat_10 AS DOUBLE) * i.i10) + (CAST(r.feat_11 AS DOUBLE) * i.i11) * (CAST(r.feat_11 AS DOUBLE) * i.i11) + (CAST(r.feat_12 AS DOUBLE) * i.i12) * (CAST(r.feat_12 AS DOUBLE) * i.i12) + (CAST(r.feat_13 AS DOUBLE) * i.i13) * (CAST(r.feat_13 AS DOUBLE) * i.i13) + (CAST(r.feat_14 AS DOUBLE) * i.i14) * (CAST(r.feat_14 AS DOUBLE) * i.i14) + (CAST(r.feat_15 AS DOUBLE) * i.i15) * (CAST(r.feat_15 AS DOUBLE) * i.i15) + (CAST(r.feat_16 AS DOUBLE) * i.i16) * (CAST(r.feat_16 AS DOUBLE) * i.i16) + (CAST(r.feat_17 AS DOUBLE) * i.i17) * (CAST(r.feat_17 AS DOUBLE) * i.i17) + (CAST(r.feat_18 AS DOUBLE) * i.i18) * (CAST(r.feat_18 AS DOUBLE) * i.i18) + (CAST(r.feat_19 AS DOUBLE) * i.i19) * (CAST(r.feat_19 AS DOUBLE) * i.i19) + (CAST(r.feat_20 AS DOUBLE) * i.i20) * (CAST(r.feat_20 AS DOUBLE) * i.i20) + (CAST(r.feat_21 AS DOUBLE) * i.i21) * (CAST(r.feat_21 AS DOUBLE) * i.i21) + (CAST(r.feat_22 AS DOUBLE) * i.i22) * (CAST(r.feat_22 AS DOUBLE) * i.i22) + (CAST(r.feat_23 AS DOUBLE) * i.i23) * (CAST(r.feat_23 AS DOUBLE) * i.i23) + (CAST(r.feat_24 AS DOUBLE) * i.i24) * (CAST(r.feat_24 AS DOUBLE) * i.i24) + (CAST(r.feat_25 AS DOUBLE) * i.i25) * (CAST(r.feat_25 AS DOUBLE) * i.i25) + (CAST(r.feat_26 AS DOUBLE) * i.i26) * (CAST(r.feat_26 AS DOUBLE) * i.i26) + (CAST(r.feat_27 AS DOUBLE) * i.i27) * (CAST(r.feat_27 AS DOUBLE) * i.i27) + (CAST(r.feat_28 AS DOUBLE) * i.i28) * (CAST(r.feat_28 AS DOUBLE) * i.i28) + (CAST(r.feat_29 AS DOUBLE) * i.i29) * (CAST(r.feat_29 AS DOUBLE) * i.i29) + (CAST(r.feat_30 AS DOUBLE) * i.i30) * (CAST(r.feat_30 AS DOUBLE) * i.i30) + (CAST(r.feat_31 AS DOUBLE) * i.i31) * (CAST(r.feat_31 AS DOUBLE) * i.i31) + (CAST(r.feat_32 AS DOUBLE) * i.i32) * (CAST(r.feat_32 AS DOUBLE) * i.i32) + (CAST(r.feat_33 AS DOUBLE) * i.i33) * (CAST(r.feat_33 AS DOUBLE) * i.i33) + (CAST(r.feat_34 AS DOUBLE) * i.i34) * (CAST(r.feat_34 AS DOUBLE) * i.i34) + (CAST(r.feat_35 AS DOUBLE) * i.i35) * (CAST(r.feat_35 AS DOUBLE) * i.i35) + (CAST(r.feat_36 AS DOUBLE) * i.i36) * (CAST(r.feat_36 AS DOUBLE) * i.i36) + (CAST(r.feat_37 AS DOUBLE) * i.i37) * (CAST(r.feat_37 AS DOUBLE) * i.i37) + (CAST(r.feat_38 AS DOUBLE) * i.i38) * (CAST(r.feat_38 AS DOUBLE) * i.i38) + (CAST(r.feat_39 AS DOUBLE) * i.i39) * (CAST(r.feat_39 AS DOUBLE) * i.i39) + (CAST(r.feat_40 AS DOUBLE) * i.i40) * (CAST(r.feat_40 AS DOUBLE) * i.i40) + (CAST(r.feat_41 AS DOUBLE) * i.i41) * (CAST(r.feat_41 AS DOUBLE) * i.i41) + (CAST(r.feat_42 AS DOUBLE) * i.i42) * (CAST(r.feat_42 AS DOUBLE) * i.i42) + (CAST(r.feat_43 AS DOUBLE) * i.i43) * (CAST(r.feat_43 AS DOUBLE) * i.i43) + (CAST(r.feat_44 AS DOUBLE) * i.i44) * (CAST(r.feat_44 AS DOUBLE) * i.i44) + (CAST(r.feat_45 AS DOUBLE) * i.i45) * (CAST(r.feat_45 AS DOUBLE) * i.i45) + (CAST(r.feat_46 AS DOUBLE) * i.i46) * (CAST(r.feat_46 AS DOUBLE) * i.i46) + (CAST(r.feat_47 AS DOUBLE) * i.i47) * (CAST(r.feat_47 AS DOUBLE) * i.i47) + (CAST(r.feat_48 AS DOUBLE) * i.i48) * (CAST(r.feat_48 AS DOUBLE) * i.i48) + (CAST(r.feat_49 AS DOUBLE) * i.i49) * (CAST(r.feat_49 AS DOUBLE) * i.i49) + (CAST(r.feat_50 AS DOUBLE) * i.i50) * (CAST(r.feat_50 AS DOUBLE) * i.i50) + (CAST(r.feat_51 AS DOUBLE) * i.i51) * (CAST(r.feat_51 AS DOUBLE) * i.i51) + (CAST(r.feat_52 AS DOUBLE) * i.i52) * (CAST(r.feat_52 AS DOUBLE) * i.i52) + (CAST(r.feat_53 AS DOUBLE) * i.i53) * (CAST(r.feat_53 AS DOUBLE) * i.i53) + (CAST(r.feat_54 AS DOUBLE) * i.i54) * (CAST(r.feat_54 AS DOUBLE) * i.i54) + (CAST(r.feat_55 AS DOUBLE) * i.i55) * (CAST(r.feat_55 AS DOUBLE) * i.i55) + (CAST(r.feat_56 AS DOUBLE) * i.i56) * (CAST(r.feat_56 AS DOUBLE) * i.i56) + (CAST(r.feat_57 AS DOUBLE) * i.i57) * (CAST(r.feat_57 AS DOUBLE) * i.i57) + (CAST(r.feat_58 AS DOUBLE) * i.i58) * (CAST(r.feat_58 AS DOUBLE) * i.i58) + (CAST(r.feat_59 AS DOUBLE) * i.i59) * (CAST(r.feat_59 AS DOUBLE) * i.i59) + (CAST(r.feat_60 AS DOUBLE) * i.i60) * (CAST(r.feat_60 AS DOUBLE) * i.i60) + (CAST(r.feat_61 AS DOUBLE) * i.i61) * (CAST(r.feat_61 AS DOUBLE) * i.i61) + (CAST(r.feat_62 AS DOUBLE) * i.i62) * (CAST(r.feat_62 AS DOUBLE) * i.i62) + (CAST(r.feat_63 AS DOUBLE) * i.i63) * (CAST(r.feat_63 AS DOUBLE) * i.i63) + (CAST(r.feat_64 AS DOUBLE) * i.i64) * (CAST(r.feat_64 AS DOUBLE) * i.i64) + (CAST(r.feat_65 AS DOUBLE) * i.i65) * (CAST(r.feat_65 AS DOUBLE) * i.i65) + (CAST(r.feat_66 AS DOUBLE) * i.i66) * (CAST(r.feat_66 AS DOUBLE) * i.i66) + (CAST(r.feat_67 AS DOUBLE) * i.i67) * (CAST(r.feat_67 AS DOUBLE) * i.i67) + (CAST(r.feat_68 AS DOUBLE) * i.i68) * (CAST(r.feat_68 AS DOUBLE) * i.i68) + (CAST(r.feat_69 AS DOUBLE) * i.i69) * (CAST(r.feat_69 AS DOUBLE) * i.i69) + (CAST(r.feat_70 AS DOUBLE) * i.i70) * (CAST(r.feat_70 AS DOUBLE) * i.i70) + (CAST(r.feat_71 AS DOUBLE) * i.i71) * (CAST(r.feat_71 AS DOUBLE) * i.i71) + (CAST(r.feat_72 AS DOUBLE) * i.i72) * (CAST(r.feat_72 AS DOUBLE) * i.i72) + (CAST(r.feat_73 AS DOUBLE) * i.i73) * (CAST(r.feat_73 AS DOUBLE) * i.i73) + (CAST(r.feat_74 AS DOUBLE) * i.i74) * (CAST(r.feat_74 AS DOUBLE) * i.i74) + (CAST(r.feat_75 AS DOUBLE) * i.i75) * (CAST(r.feat_75 AS DOUBLE) * i.i75) + (CAST(r.feat_76 AS DOUBLE) * i.i76) * (CAST(r.feat_76 AS DOUBLE) * i.i76) + (CAST(r.feat_77 AS DOUBLE) * i.i77) * (CAST(r.feat_77 AS DOUBLE) * i.i77) + (CAST(r.feat_78 AS DOUBLE) * i.i78) * (CAST(r.feat_78 AS DOUBLE) * i.i78) + (CAST(r.feat_79 AS DOUBLE) * i.i79) * (CAST(r.feat_79 AS DOUBLE) * i.i79) + (CAST(r.feat_80 AS DOUBLE) * i.i80) * (CAST(r.feat_80 AS DOUBLE) * i.i80) + (CAST(r.feat_81 AS DOUBLE) * i.i81) * (CAST(r.feat_81 AS DOUBLE) * i.i81) + (CAST(r.feat_82 AS DOUBLE) * i.i82) * (CAST(r.feat_82 AS DOUBLE) * i.i82) + (CAST(r.feat_83 AS DOUBLE) * i.i83) * (CAST(r.feat_83 AS DOUBLE) * i.i83) + (CAST(r.feat_84 AS DOUBLE) * i.i84) * (CAST(r.feat_84 AS DOUBLE) * i.i84) + (CAST(r.feat_85 AS DOUBLE) * i.i85) * (CAST(r.feat_85 AS DOUBLE) * i.i85) + (CAST(r.feat_86 AS DOUBLE) * i.i86) * (CAST(r.feat_86 AS DOUBLE) * i.i86) + (CAST(r.feat_87 AS DOUBLE) * i.i87) * (CAST(r.feat_87 AS DOUBLE) * i.i87) + (CAST(r.feat_88 AS DOUBLE) * i.i88) * (CAST(r.feat_88 AS DOUBLE) * i.i88) + (CAST(r.feat_89 AS DOUBLE) * i.i89) * (CAST(r.feat_89 AS DOUBLE) * i.i89) + (CAST(r.feat_90 AS DOUBLE) * i.i90) * (CAST(r.feat_90 AS DOUBLE) * i.i90) + (CAST(r.feat_91 AS DOUBLE) * i.i91) * (CAST(r.feat_91 AS DOUBLE) * i.i91) + (CAST(r.feat_92 AS DOUBLE) * i.i92) * (CAST(r.feat_92 AS DOUBLE) * i.i92) + (CAST(r.feat_93 AS DOUBLE) * i.i93) * (CAST(r.feat_93 AS DOUBLE) * i.i93)) AS nrm FROM tr r, i)
SELECT id, [CASE WHEN nrm > 0 THEN w1 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w2 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w3 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w4 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w5 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w6 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w7 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w8 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w9 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w10 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w11 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w12 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w13 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w14 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w15 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w16 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w17 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w18 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w19 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w20 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w21 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w22 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w23 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w24 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w25 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w26 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w27 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w28 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w29 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w30 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w31 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w32 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w33 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w34 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w35 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w36 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w37 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w38 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w39 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w40 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w41 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w42 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w43 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w44 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w45 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w46 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w47 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w48 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w49 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w50 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w51 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w52 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w53 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w54 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w55 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w56 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w57 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w58 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w59 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w60 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w61 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w62 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w63 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w64 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w65 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w66 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w67 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w68 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w69 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w70 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w71 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w72 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w73 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w74 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w75 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w76 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w77 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w78 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w79 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w80 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w81 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w82 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w83 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w84 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w85 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w86 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w87 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w88 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w89 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w90 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w91 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w92 / nrm ELSE 0.0 END, CASE WHEN nrm > 0 THEN w93 / nrm ELSE 0.0 END] AS features FROM w
