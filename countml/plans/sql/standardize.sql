WITH tr AS (SELECT DISTINCT id, feat_1, feat_2, feat_3, feat_4, feat_5, feat_6, feat_7, feat_8, feat_9, feat_10, feat_11, feat_12, feat_13, feat_14, feat_15, feat_16, feat_17, feat_18, feat_19, feat_20, feat_21, feat_22, feat_23, feat_24, feat_25, feat_26, feat_27, feat_28, feat_29, feat_30, feat_31, feat_32, feat_33, feat_34, feat_35, feat_36, feat_37, feat_38, feat_39, feat_40, feat_41, feat_42, feat_43, feat_44, feat_45, feat_46, feat_47, feat_48, feat_49, feat_50, feat_51, feat_52, feat_53, feat_54, feat_55, feat_56, feat_57, feat_58, feat_59, feat_60, feat_61, feat_62, feat_63, feat_64, feat_65, feat_66, feat_67, feat_68, feat_69, feat_70, feat_71, feat_72, feat_73, feat_74, feat_75, feat_76, feat_77, feat_78, feat_79, feat_80, feat_81, feat_82, feat_83, feat_84, feat_85, feat_86, feat_87, feat_88, feat_89, feat_90, feat_91, feat_92, feat_93 FROM train_counts WHERE feat_1 IS NOT NULL AND feat_2 IS NOT NULL AND feat_3 IS NOT NULL AND feat_4 IS NOT NULL AND feat_5 IS NOT NULL AND feat_6 IS NOT NULL AND feat_7 IS NOT NULL AND feat_8 IS NOT NULL AND feat_9 IS NOT NULL AND feat_10 IS NOT NULL AND feat_11 IS NOT NULL AND feat_12 IS NOT NULL AND feat_13 IS NOT NULL AND feat_14 IS NOT NULL AND feat_15 IS NOT NULL AND feat_16 IS NOT NULL AND feat_17 IS NOT NULL AND feat_18 IS NOT NULL AND feat_19 IS NOT NULL AND feat_20 IS NOT NULL AND feat_21 IS NOT NULL AND feat_22 IS NOT NULL AND feat_23 IS NOT NULL AND feat_24 IS NOT NULL AND feat_25 IS NOT NULL AND feat_26 IS NOT NULL AND feat_27 IS NOT NULL AND feat_28 IS NOT NULL AND feat_29 IS NOT NULL AND feat_30 IS NOT NULL AND feat_31 IS NOT NULL AND feat_32 IS NOT NULL AND feat_33 IS NOT NULL AND feat_34 IS NOT NULL AND feat_35 IS NOT NULL AND feat_36 IS NOT NULL AND feat_37 IS NOT NULL AND feat_38 IS NOT NULL AND feat_39 IS NOT NULL AND feat_40 IS NOT NULL AND feat_41 IS NOT NULL AND feat_42 IS NOT NULL AND feat_43 IS NOT NULL AND feat_44 IS NOT NULL AND feat_45 IS NOT NULL AND feat_46 IS NOT NULL AND feat_47 IS NOT NULL AND feat_48 IS NOT NULL AND feat_49 IS NOT NULL AND feat_50 IS NOT NULL AND feat_51 IS NOT NULL AND feat_52 IS NOT NULL AND feat_53 IS NOT NULL AND feat_54 IS NOT NULL AND feat_55 IS NOT NULL AND feat_56 IS NOT NULL AND feat_57 IS NOT NULL AND feat_58 IS NOT NULL AND feat_59 IS NOT NULL AND feat_60 IS NOT NULL AND feat_61 IS NOT NULL AND feat_62 IS NOT NULL AND feat_63 IS NOT NULL AND feat_64 IS NOT NULL AND feat_65 IS NOT NULL AND feat_66 IS NOT NULL AND feat_67 IS NOT NULL AND feat_68 IS NOT NULL AND feat_69 IS NOT NULL AND feat_70 IS NOT NULL AND feat_71 IS NOT NULL AND feat_72 IS NOT NULL AND feat_73 IS NOT NULL AND feat_74 IS NOT NULL AND feat_75 IS NOT NULL AND feat_76 IS NOT NULL AND feat_77 IS NOT NULL AND feat_78 IS NOT NULL AND feat_79 IS NOT NULL AND feat_80 IS NOT NULL AND feat_81 IS NOT NULL AND feat_82 IS NOT NULL AND feat_83 IS NOT NULL AND feat_84 IS NOT NULL AND feat_85 IS NOT NULL AND feat_86 IS NOT NULL AND feat_87 IS NOT NULL AND feat_88 IS NOT NULL AND feat_89 IS NOT NULL AND feat_90 IS NOT NULL AND feat_91 IS NOT NULL AND feat_92 IS NOT NULL AND feat_93 IS NOT NULL),
s AS (SELECT avg(feat_1) AS m1, stddev_samp(feat_1) AS s1, avg(feat_2) AS m2, stddev_samp(feat_2) AS s2, avg(feat_3) AS m3, stddev_samp(feat_3) AS s3, avg(feat_4) AS m4, stddev_samp(feat_4) AS s4, avg(feat_5) AS m5, stddev_samp(feat_5) AS s5, avg(feat_6) AS m6, stddev_samp(feat_6) AS s6, avg(feat_7) AS m7, stddev_samp(feat_7) AS s7, avg(feat_8) AS m8, stddev_samp(feat_8) AS s8, avg(feat_9) AS m9, stddev_samp(feat_9) AS s9, avg(feat_10) AS m10, stddev_samp(feat_10) AS s10, avg(feat_11) AS m11, stddev_samp(feat_11) AS s11, avg(feat_12) AS m12, stddev_samp(feat_12) AS s12, avg(feat_13) AS m13, stddev_samp(feat_13) AS s13, avg(feat_14) AS m14, stddev_samp(feat_14) AS s14, avg(feat_15) AS m15, stddev_samp(feat_15) AS s15, avg(feat_16) AS m16, stddev_samp(feat_16) AS s16, avg(feat_17) AS m17, stddev_samp(feat_17) AS s17, avg(feat_18) AS m18, stddev_samp(feat_18) AS s18, avg(feat_19) AS m19, stddev_samp(feat_19) AS s19, avg(feat_20) AS m20, stddev_samp(feat_20) AS s20, avg(feat_21) AS m21, stddev_samp(feat_21) AS s21, avg(feat_22) AS m22, stddev_samp(feat_22) AS s22, avg(feat_23) AS m23, stddev_samp(feat_23) AS s23, avg(feat_24) AS m24, stddev_samp(feat_24) AS s24, avg(feat_25) AS m25, stddev_samp(feat_25) AS s25, avg(feat_26) AS m26, stddev_samp(feat_26) AS s26, avg(feat_27) AS m27, stddev_samp(feat_27) AS s27, avg(feat_28) AS m28, stddev_samp(feat_28) AS s28, avg(feat_29) AS m29, stddev_samp(feat_29) AS s29, avg(feat_30) AS m30, stddev_samp(feat_30) AS s30, avg(feat_31) AS m31, stddev_samp(feat_31) AS s31, avg(feat_32) AS m32, stddev_samp(feat_32) AS s32, avg(feat_33) AS m33, stddev_samp(feat_33) AS s33, avg(feat_34) AS m34, stddev_samp(feat_34) AS s34, avg(feat_35) AS m35, stddev_samp(feat_35) AS s35, avg(feat_36) AS m36, stddev_samp(feat_36) AS s36, avg(feat_37) AS m37, stddev_samp(feat_37) AS s37, avg(feat_38) AS m38, stddev_samp(feat_38) AS s38, avg(feat_39) AS m39, stddev_samp(feat_39) AS s39, avg(feat_40) AS m40, stddev_samp(feat_40) AS s40, avg(feat_41) AS m41, stddev_samp(feat_41) AS s41, avg(feat_42) AS m42, stddev_samp(feat_42) AS s42, avg(feat_43) AS m43, stddev_samp(feat_43) AS s43, avg(feat_44) AS m44, stddev_samp(feat_44) AS s44, avg(feat_45) AS m45, stddev_samp(feat_45) AS s45, avg(feat_46) AS m46, stddev_samp(feat_46) AS s46, avg(feat_47) AS m47, stddev_samp(feat_47) AS s47, avg(feat_48) AS m48, stddev_samp(feat_48) AS s48, avg(feat_49) AS m49, stddev_samp(feat_49) AS s49, avg(feat_50) AS m50, stddev_samp(feat_50) AS s50, avg(feat_51) AS m51, stddev_samp(feat_51) AS s51, avg(feat_52) AS m52, stddev_samp(feat_52) AS s52, avg(feat_53) AS m53, stddev_samp(feat_53) AS s53, avg(feat_54) AS m54, stddev_samp(feat_54) AS s54, avg(feat_55) AS m55, stddev_samp(feat_55) AS s55, avg(feat_56) AS m56, stddev_samp(feat_56) AS s56, avg(feat_57) AS m57, stddev_samp(feat_57) AS s57, avg(feat_58) AS m58, stddev_samp(feat_58) AS s58, avg(feat_59) AS m59, stddev_samp(feat_59) AS s59, avg(feat_60) AS m60, stddev_samp(feat_60) AS s60, avg(feat_61) AS m61, stddev_samp(feat_61) AS s61, avg(feat_62) AS m62, stddev_samp(feat_62) AS s62, avg(feat_63) AS m63, stddev_samp(feat_63) AS s63, avg(feat_64) AS m64, stddev_samp(feat_64) AS s64, avg(feat_65) AS m65, stddev_samp(feat_65) AS s65, avg(feat_66) AS m66, stddev_samp(feat_66) AS s66, avg(feat_67) AS m67, stddev_samp(feat_67) AS s67, avg(feat_68) AS m68, stddev_samp(feat_68) AS s68, avg(feat_69) AS m69, stddev_samp(feat_69) AS s69, avg(feat_70) AS m70, stddev_samp(feat_70) AS s70, avg(feat_71) AS m71, stddev_samp(feat_71) AS s71, avg(feat_72) AS m72, stddev_samp(feat_72) AS s72, avg(feat_73) AS m73, stddev_samp(feat_73) AS s73, avg(feat_74) AS m74, stddev_samp(feat_74) AS s74, avg(feat_75) AS m75, stddev_samp(feat_75) AS s75, avg(feat_76) AS m76, stddev_samp(feat_76) AS s76, avg(feat_77) AS m77, stddev_samp(feat_77) AS s77, avg(feat_78) AS m78, stddev_samp(feat_78) AS s78, avg(feat_79) AS m79, stddev_samp(feat_79) AS s79, avg(feat_80) AS m80, stddev_samp(feat_80) AS s80, avg(feat_81) AS m81, stddev_samp(feat_81) AS s81, avg(feat_82) AS m82, stddev_samp(feat_82) AS s82, avg(feat_83) AS m83, stddev_samp(feat_83) AS s83, avg(feat_84) AS m84, stddev_samp(feat_84) AS s84, avg(feat_85) AS m85, stddev_samp(feat_85) AS s85, avg(feat_86) AS m86, stddev_samp(feat_86) AS s86, avg(feat_87) AS m87, stddev_samp(feat_87) AS s87, avg(feat_88) AS m88, stddev_samp(feat_88) AS s88, avg(feat_89) AS m89, stddev_samp(feat_89) AS s89, avg(feat_90) AS m90, stddev_samp(feat_90) AS s90, avg(feat_91) AS m91, stddev_samp(feat_91) AS s91, avg(feat_92) AS m92, stddev_samp(feat_92) AS s92, avg(feat_93) AS m93, stddev_samp(feat_93) AS s93 FROM tr)
SELECT id, [CASE WHEN s1 IS NULL OR s1 = 0 THEN 0.0 ELSE (feat_1 - m1) / s1 END, CASE WHEN s2 IS NULL OR s2 = 0 THEN 0.0 ELSE (feat_2 - m2) / s2 END, CASE WHEN s3 IS NULL OR s3 = 0 THEN 0.0 ELSE (feat_3 - m3) / s3 END, CASE WHEN s4 IS NULL OR s4 = 0 THEN 0.0 ELSE (feat_4 - m4) / s4 END, CASE WHEN s5 IS NULL OR s5 = 0 THEN 0.0 ELSE (feat_5 - m5) / s5 END, CASE WHEN s6 IS NULL OR s6 = 0 THEN 0.0 ELSE (feat_6 - m6) / s6 END, CASE WHEN s7 IS NULL OR s7 = 0 THEN 0.0 ELSE (feat_7 - m7) / s7 END, CASE WHEN s8 IS NULL OR s8 = 0 THEN 0.0 ELSE (feat_8 - m8) / s8 END, CASE WHEN s9 IS NULL OR s9 = 0 THEN 0.0 ELSE (feat_9 - m9) / s9 END, CASE WHEN s10 IS NULL OR s10 = 0 THEN 0.0 ELSE (feat_10 - m10) / s10 END, CASE WHEN s11 IS NULL OR s11 = 0 THEN 0.0 ELSE (feat_11 - m11) / s11 END, CASE WHEN s12 IS NULL OR s12 = 0 THEN 0.0 ELSE (feat_12 - m12) / s12 END, CASE WHEN s13 IS NULL OR s13 = 0 THEN 0.0 ELSE (feat_13 - m13) / s13 END, CASE WHEN s14 IS NULL OR s14 = 0 THEN 0.0 ELSE (feat_14 - m14) / s14 END, CASE WHEN s15 IS NULL OR s15 = 0 THEN 0.0 ELSE (feat_15 - m15) / s15 END, CASE WHEN s16 IS NULL OR s16 = 0 THEN 0.0 ELSE (feat_16 - m16) / s16 END, CASE WHEN s17 IS NULL OR s17 = 0 THEN 0.0 ELSE (feat_17 - m17) / s17 END, CASE WHEN s18 IS NULL OR s18 = 0 THEN 0.0 ELSE (feat_18 - m18) / s18 END, CASE WHEN s19 IS NULL OR s19 = 0 THEN 0.0 ELSE (feat_19 - m19) / s19 END, CASE WHEN s20 IS NULL OR s20 = 0 THEN 0.0 ELSE (feat_20 - m20) / s20 END, CASE WHEN s21 IS NULL OR s21 = 0 THEN 0.0 ELSE (feat_21 - m21) / s21 END, CASE WHEN s22 IS NULL OR s22 = 0 THEN 0.0 ELSE (feat_22 - m22) / s22 END, CASE WHEN s23 IS NULL OR s23 = 0 THEN 0.0 ELSE (feat_23 - m23) / s23 END, CASE WHEN s24 IS NULL OR s24 = 0 THEN 0.0 ELSE (feat_24 - m24) / s24 END, CASE WHEN s25 IS NULL OR s25 = 0 THEN 0.0 ELSE (feat_25 - m25) / s25 END, CASE WHEN s26 IS NULL OR s26 = 0 THEN 0.0 ELSE (feat_26 - m26) / s26 END, CASE WHEN s27 IS NULL OR s27 = 0 THEN 0.0 ELSE (feat_27 - m27) / s27 END, CASE WHEN s28 IS NULL OR s28 = 0 THEN 0.0 ELSE (feat_28 - m28) / s28 END, CASE WHEN s29 IS NULL OR s29 = 0 THEN 0.0 ELSE (feat_29 - m29) / s29 END, CASE WHEN s30 IS NULL OR s30 = 0 THEN 0.0 ELSE (feat_30 - m30) / s30 END, CASE WHEN s31 IS NULL OR s31 = 0 THEN 0.0 ELSE (feat_31 - m31) / s31 END, CASE WHEN s32 IS NULL OR s32 = 0 THEN 0.0 ELSE (feat_32 - m32) / s32 END, CASE WHEN s33 IS NULL OR s33 = 0 THEN 0.0 ELSE (feat_33 - m33) / s33 END, CASE WHEN s34 IS NULL OR s34 = 0 THEN 0.0 ELSE (feat_34 - m34) / s34 END, CASE WHEN s35 IS NULL OR s35 = 0 THEN 0.0 ELSE (feat_35 - m35) / s35 END, CASE WHEN s36 IS NULL OR s36 = 0 THEN 0.0 ELSE (feat_36 - m36) / s36 END, CASE WHEN s37 IS NULL OR s37 = 0 THEN 0.0 ELSE (feat_37 - m37) / s37 END, CASE WHEN s38 IS NULL OR s38 = 0 THEN 0.0 ELSE (feat_38 - m38) / s38 END, CASE WHEN s39 IS NULL OR s39 = 0 THEN 0.0 ELSE (feat_39 - m39) / s39 END, CASE WHEN s40 IS NULL OR s40 = 0 THEN 0.0 ELSE (feat_40 - m40) / s40 END, CASE WHEN s41 IS NULL OR s41 = 0 THEN 0.0 ELSE (feat_41 - m41) / s41 END, CASE WHEN s42 IS NULL OR s42 = 0 THEN 0.0 ELSE (feat_42 - m42) / s42 END, CASE WHEN s43 IS NULL OR s43 = 0 THEN 0.0 ELSE (feat_43 - m43) / s43 END, CASE WHEN s44 IS NULL OR s44 = 0 THEN 0.0 ELSE (feat_44 - m44) / s44 END, CASE WHEN s45 IS NULL OR s45 = 0 THEN 0.0 ELSE (feat_45 - m45) / s45 END, CASE WHEN s46 IS NULL OR s46 = 0 THEN 0.0 ELSE (feat_46 - m46) / s46 END, CASE WHEN s47 IS NULL OR s47 = 0 THEN 0.0 ELSE (feat_47 - m47) / s47 END, CASE WHEN s48 IS NULL OR s48 = 0 THEN 0.0 ELSE (feat_48 - m48) / s48 END, CASE WHEN s49 IS NULL OR s49 = 0 THEN 0.0 ELSE (feat_49 - m49) / s49 END, CASE WHEN s50 IS NULL OR s50 = 0 THEN 0.0 ELSE (feat_50 - m50) / s50 END, CASE WHEN s51 IS NULL OR s51 = 0 THEN 0.0 ELSE (feat_51 - m51) / s51 END, CASE WHEN s52 IS NULL OR s52 = 0 THEN 0.0 ELSE (feat_52 - m52) / s52 END, CASE WHEN s53 IS NULL OR s53 = 0 THEN 0.0 ELSE (feat_53 - m53) / s53 END, CASE WHEN s54 IS NULL OR s54 = 0 THEN 0.0 ELSE (feat_54 - m54) / s54 END, CASE WHEN s55 IS NULL OR s55 = 0 THEN 0.0 ELSE (feat_55 - m55) / s55 END, CASE WHEN s56 IS NULL OR s56 = 0 THEN 0.0 ELSE (feat_56 - m56) / s56 END, CASE WHEN s57 IS NULL OR s57 = 0 THEN 0.0 ELSE (feat_57 - m57) / s57 END, CASE WHEN s58 IS NULL OR s58 = 0 THEN 0.0 ELSE (feat_58 - m58) / s58 END, CASE WHEN s59 IS NULL OR s59 = 0 THEN 0.0 ELSE (feat_59 - m59) / s59 END, CASE WHEN s60 IS NULL OR s60 = 0 THEN 0.0 ELSE (feat_60 - m60) / s60 END, CASE WHEN s61 IS NULL OR s61 = 0 THEN 0.0 ELSE (feat_61 - m61) / s61 END, CASE WHEN s62 IS NULL OR s62 = 0 THEN 0.0 ELSE (feat_62 - m62) / s62 END, CASE WHEN s63 IS NULL OR s63 = 0 THEN 0.0 ELSE (feat_63 - m63) / s63 END, CASE WHEN s64 IS NULL OR s64 = 0 THEN 0.0 ELSE (feat_64 - m64) / s64 END, CASE WHEN s65 IS NULL OR s65 = 0 THEN 0.0 ELSE (feat_65 - m65) / s65 END, CASE WHEN s66 IS NULL OR s66 = 0 THEN 0.0 ELSE (feat_66 - m66) / s66 END, CASE WHEN s67 IS NULL OR s67 = 0 THEN 0.0 ELSE (feat_67 - m67) / s67 END, CASE WHEN s68 IS NULL OR s68 = 0 THEN 0.0 ELSE (feat_68 - m68) / s68 END, CASE WHEN s69 IS NULL OR s69 = 0 THEN 0.0 ELSE (feat_69 - m69) / s69 END, CASE WHEN s70 IS NULL OR s70 = 0 THEN 0.0 ELSE (feat_70 - m70) / s70 END, CASE WHEN s71 IS NULL OR s71 = 0 THEN 0.0 ELSE (feat_71 - m71) / s71 END, CASE WHEN s72 IS NULL OR s72 = 0 THEN 0.0 ELSE (feat_72 - m72) / s72 END, CASE WHEN s73 IS NULL OR s73 = 0 THEN 0.0 ELSE (feat_73 - m73) / s73 END, CASE WHEN s74 IS NULL OR s74 = 0 THEN 0.0 ELSE (feat_74 - m74) / s74 END, CASE WHEN s75 IS NULL OR s75 = 0 THEN 0.0 ELSE (feat_75 - m75) / s75 END, CASE WHEN s76 IS NULL OR s76 = 0 THEN 0.0 ELSE (feat_76 - m76) / s76 END, CASE WHEN s77 IS NULL OR s77 = 0 THEN 0.0 ELSE (feat_77 - m77) / s77 END, CASE WHEN s78 IS NULL OR s78 = 0 THEN 0.0 ELSE (feat_78 - m78) / s78 END, CASE WHEN s79 IS NULL OR s79 = 0 THEN 0.0 ELSE (feat_79 - m79) / s79 END, CASE WHEN s80 IS NULL OR s80 = 0 THEN 0.0 ELSE (feat_80 - m80) / s80 END, CASE WHEN s81 IS NULL OR s81 = 0 THEN 0.0 ELSE (feat_81 - m81) / s81 END, CASE WHEN s82 IS NULL OR s82 = 0 THEN 0.0 ELSE (feat_82 - m82) / s82 END, CASE WHEN s83 IS NULL OR s83 = 0 THEN 0.0 ELSE (feat_83 - m83) / s83 END, CASE WHEN s84 IS NULL OR s84 = 0 THEN 0.0 ELSE (feat_84 - m84) / s84 END, CASE WHEN s85 IS NULL OR s85 = 0 THEN 0.0 ELSE (feat_85 - m85) / s85 END, CASE WHEN s86 IS NULL OR s86 = 0 THEN 0.0 ELSE (feat_86 - m86) / s86 END, CASE WHEN s87 IS NULL OR s87 = 0 THEN 0.0 ELSE (feat_87 - m87) / s87 END, CASE WHEN s88 IS NULL OR s88 = 0 THEN 0.0 ELSE (feat_88 - m88) / s88 END, CASE WHEN s89 IS NULL OR s89 = 0 THEN 0.0 ELSE (feat_89 - m89) / s89 END, CASE WHEN s90 IS NULL OR s90 = 0 THEN 0.0 ELSE (feat_90 - m90) / s90 END, CASE WHEN s91 IS NULL OR s91 = 0 THEN 0.0 ELSE (feat_91 - m91) / s91 END, CASE WHEN s92 IS NULL OR s92 = 0 THEN 0.0 ELSE (feat_92 - m92) / s92 END, CASE WHEN s93 IS NULL OR s93 = 0 THEN 0.0 ELSE (feat_93 - m93) / s93 END] AS features
FROM tr, s
