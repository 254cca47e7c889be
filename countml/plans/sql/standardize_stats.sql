WITH tr AS (SELECT DISTINCT id, feat_1, feat_2, feat_3, feat_4, feat_5, feat_6, feat_7, feat_8, feat_9, feat_10, feat_11, feat_12, feat_13, feat_14, feat_15, feat_16, feat_17, feat_18, feat_19, feat_20, feat_21, feat_22, feat_23, feat_24, feat_25, feat_26, feat_27, feat_28, feat_29, feat_30, feat_31, feat_32, feat_33, feat_34, feat_35, feat_36, feat_37, feat_38, feat_39, feat_40, feat_41, feat_42, feat_43, feat_44, feat_45, feat_46, feat_47, feat_48, feat_49, feat_50, feat_51, feat_52, feat_53, feat_54, feat_55, feat_56, feat_57, feat_58, feat_59, feat_60, feat_61, feat_62, feat_63, feat_64, feat_65, feat_66, feat_67, feat_68, feat_69, feat_70, feat_71, feat_72, feat_73, feat_74, feat_75, feat_76, feat_77, feat_78, feat_79, feat_80, feat_81, feat_82, feat_83, feat_84, feat_85, feat_86, feat_87, feat_88, feat_89, feat_90, feat_91, feat_92, feat_93 FROM train_counts WHERE feat_1 IS NOT NULL AND feat_2 IS NOT NULL AND feat_3 IS NOT NULL AND feat_4 IS NOT NULL AND feat_5 IS NOT NULL AND feat_6 IS NOT NULL AND feat_7 IS NOT NULL AND feat_8 IS NOT NULL AND feat_9 IS NOT NULL AND feat_10 IS NOT NULL AND feat_11 IS NOT NULL AND feat_12 IS NOT NULL AND feat_13 IS NOT NULL AND feat_14 IS NOT NULL AND feat_15 IS NOT NULL AND feat_16 IS NOT NULL AND feat_17 IS NOT NULL AND feat_18 IS NOT NULL AND feat_19 IS NOT NULL AND feat_20 IS NOT NULL AND feat_21 IS NOT NULL AND feat_22 IS NOT NULL AND feat_23 IS NOT NULL AND feat_24 IS NOT NULL AND feat_25 IS NOT NULL AND feat_26 IS NOT NULL AND feat_27 IS NOT NULL AND feat_28 IS NOT NULL AND feat_29 IS NOT NULL AND feat_30 IS NOT NULL AND feat_31 IS NOT NULL AND feat_32 IS NOT NULL AND feat_33 IS NOT NULL AND feat_34 IS NOT NULL AND feat_35 IS NOT NULL AND feat_36 IS NOT NULL AND feat_37 IS NOT NULL AND feat_38 IS NOT NULL AND feat_39 IS NOT NULL AND feat_40 IS NOT NULL AND feat_41 IS NOT NULL AND feat_42 IS NOT NULL AND feat_43 IS NOT NULL AND feat_44 IS NOT NULL AND feat_45 IS NOT NULL AND feat_46 IS NOT NULL AND feat_47 IS NOT NULL AND feat_48 IS NOT NULL AND feat_49 IS NOT NULL AND feat_50 IS NOT NULL AND feat_51 IS NOT NULL AND feat_52 IS NOT NULL AND feat_53 IS NOT NULL AND feat_54 IS NOT NULL AND feat_55 IS NOT NULL AND feat_56 IS NOT NULL AND feat_57 IS NOT NULL AND feat_58 IS NOT NULL AND feat_59 IS NOT NULL AND feat_60 IS NOT NULL AND feat_61 IS NOT NULL AND feat_62 IS NOT NULL AND feat_63 IS NOT NULL AND feat_64 IS NOT NULL AND feat_65 IS NOT NULL AND feat_66 IS NOT NULL AND feat_67 IS NOT NULL AND feat_68 IS NOT NULL AND feat_69 IS NOT NULL AND feat_70 IS NOT NULL AND feat_71 IS NOT NULL AND feat_72 IS NOT NULL AND feat_73 IS NOT NULL AND feat_74 IS NOT NULL AND feat_75 IS NOT NULL AND feat_76 IS NOT NULL AND feat_77 IS NOT NULL AND feat_78 IS NOT NULL AND feat_79 IS NOT NULL AND feat_80 IS NOT NULL AND feat_81 IS NOT NULL AND feat_82 IS NOT NULL AND feat_83 IS NOT NULL AND feat_84 IS NOT NULL AND feat_85 IS NOT NULL AND feat_86 IS NOT NULL AND feat_87 IS NOT NULL AND feat_88 IS NOT NULL AND feat_89 IS NOT NULL AND feat_90 IS NOT NULL AND feat_91 IS NOT NULL AND feat_92 IS NOT NULL AND feat_93 IS NOT NULL),
agg AS (SELECT count(*) AS n, avg(feat_1) AS m_feat_1, stddev_samp(feat_1) AS s_feat_1, min(feat_1) = max(feat_1) AS c_feat_1, avg(feat_2) AS m_feat_2, stddev_samp(feat_2) AS s_feat_2, min(feat_2) = max(feat_2) AS c_feat_2, avg(feat_3) AS m_feat_3, stddev_samp(feat_3) AS s_feat_3, min(feat_3) = max(feat_3) AS c_feat_3, avg(feat_4) AS m_feat_4, stddev_samp(feat_4) AS s_feat_4, min(feat_4) = max(feat_4) AS c_feat_4, avg(feat_5) AS m_feat_5, stddev_samp(feat_5) AS s_feat_5, min(feat_5) = max(feat_5) AS c_feat_5, avg(feat_6) AS m_feat_6, stddev_samp(feat_6) AS s_feat_6, min(feat_6) = max(feat_6) AS c_feat_6, avg(feat_7) AS m_feat_7, stddev_samp(feat_7) AS s_feat_7, min(feat_7) = max(feat_7) AS c_feat_7, avg(feat_8) AS m_feat_8, stddev_samp(feat_8) AS s_feat_8, min(feat_8) = max(feat_8) AS c_feat_8, avg(feat_9) AS m_feat_9, stddev_samp(feat_9) AS s_feat_9, min(feat_9) = max(feat_9) AS c_feat_9, avg(feat_10) AS m_feat_10, stddev_samp(feat_10) AS s_feat_10, min(feat_10) = max(feat_10) AS c_feat_10, avg(feat_11) AS m_feat_11, stddev_samp(feat_11) AS s_feat_11, min(feat_11) = max(feat_11) AS c_feat_11, avg(feat_12) AS m_feat_12, stddev_samp(feat_12) AS s_feat_12, min(feat_12) = max(feat_12) AS c_feat_12, avg(feat_13) AS m_feat_13, stddev_samp(feat_13) AS s_feat_13, min(feat_13) = max(feat_13) AS c_feat_13, avg(feat_14) AS m_feat_14, stddev_samp(feat_14) AS s_feat_14, min(feat_14) = max(feat_14) AS c_feat_14, avg(feat_15) AS m_feat_15, stddev_samp(feat_15) AS s_feat_15, min(feat_15) = max(feat_15) AS c_feat_15, avg(feat_16) AS m_feat_16, stddev_samp(feat_16) AS s_feat_16, min(feat_16) = max(feat_16) AS c_feat_16, avg(feat_17) AS m_feat_17, stddev_samp(feat_17) AS s_feat_17, min(feat_17) = max(feat_17) AS c_feat_17, avg(feat_18) AS m_feat_18, stddev_samp(feat_18) AS s_feat_18, min(feat_18) = max(feat_18) AS c_feat_18, avg(feat_19) AS m_feat_19, stddev_samp(feat_19) AS s_feat_19, min(feat_19) = max(feat_19) AS c_feat_19, avg(feat_20) AS m_feat_20, stddev_samp(feat_20) AS s_feat_20, min(feat_20) = max(feat_20) AS c_feat_20, avg(feat_21) AS m_feat_21, stddev_samp(feat_21) AS s_feat_21, min(feat_21) = max(feat_21) AS c_feat_21, avg(feat_22) AS m_feat_22, stddev_samp(feat_22) AS s_feat_22, min(feat_22) = max(feat_22) AS c_feat_22, avg(feat_23) AS m_feat_23, stddev_samp(feat_23) AS s_feat_23, min(feat_23) = max(feat_23) AS c_feat_23, avg(feat_24) AS m_feat_24, stddev_samp(feat_24) AS s_feat_24, min(feat_24) = max(feat_24) AS c_feat_24, avg(feat_25) AS m_feat_25, stddev_samp(feat_25) AS s_feat_25, min(feat_25) = max(feat_25) AS c_feat_25, avg(feat_26) AS m_feat_26, stddev_samp(feat_26) AS s_feat_26, min(feat_26) = max(feat_26) AS c_feat_26, avg(feat_27) AS m_feat_27, stddev_samp(feat_27) AS s_feat_27, min(feat_27) = max(feat_27) AS c_feat_27, avg(feat_28) AS m_feat_28, stddev_samp(feat_28) AS s_feat_28, min(feat_28) = max(feat_28) AS c_feat_28, avg(feat_29) AS m_feat_29, stddev_samp(feat_29) AS s_feat_29, min(feat_29) = max(feat_29) AS c_feat_29, avg(feat_30) AS m_feat_30, stddev_samp(feat_30) AS s_feat_30, min(feat_30) = max(feat_30) AS c_feat_30, avg(feat_31) AS m_feat_31, stddev_samp(feat_31) AS s_feat_31, min(feat_31) = max(feat_31) AS c_feat_31, avg(feat_32) AS m_feat_32, stddev_samp(feat_32) AS s_feat_32, min(feat_32) = max(feat_32) AS c_feat_32, avg(feat_33) AS m_feat_33, stddev_samp(feat_33) AS s_feat_33, min(feat_33) = max(feat_33) AS c_feat_33, avg(feat_34) AS m_feat_34, stddev_samp(feat_34) AS s_feat_34, min(feat_34) = max(feat_34) AS c_feat_34, avg(feat_35) AS m_feat_35, stddev_samp(feat_35) AS s_feat_35, min(feat_35) = max(feat_35) AS c_feat_35, avg(feat_36) AS m_feat_36, stddev_samp(feat_36) AS s_feat_36, min(feat_36) = max(feat_36) AS c_feat_36, avg(feat_37) AS m_feat_37, stddev_samp(feat_37) AS s_feat_37, min(feat_37) = max(feat_37) AS c_feat_37, avg(feat_38) AS m_feat_38, stddev_samp(feat_38) AS s_feat_38, min(feat_38) = max(feat_38) AS c_feat_38, avg(feat_39) AS m_feat_39, stddev_samp(feat_39) AS s_feat_39, min(feat_39) = max(feat_39) AS c_feat_39, avg(feat_40) AS m_feat_40, stddev_samp(feat_40) AS s_feat_40, min(feat_40) = max(feat_40) AS c_feat_40, avg(feat_41) AS m_feat_41, stddev_samp(feat_41) AS s_feat_41, min(feat_41) = max(feat_41) AS c_feat_41, avg(feat_42) AS m_feat_42, stddev_samp(feat_42) AS s_feat_42, min(feat_42) = max(feat_42) AS c_feat_42, avg(feat_43) AS m_feat_43, stddev_samp(feat_43) AS s_feat_43, min(feat_43) = max(feat_43) AS c_feat_43, avg(feat_44) AS m_feat_44, stddev_samp(feat_44) AS s_feat_44, min(feat_44) = max(feat_44) AS c_feat_44, avg(feat_45) AS m_feat_45, stddev_samp(feat_45) AS s_feat_45, min(feat_45) = max(feat_45) AS c_feat_45, avg(feat_46) AS m_feat_46, stddev_samp(feat_46) AS s_feat_46, min(feat_46) = max(feat_46) AS c_feat_46, avg(feat_47) AS m_feat_47, stddev_samp(feat_47) AS s_feat_47, min(feat_47) = max(feat_47) AS c_feat_47, avg(feat_48) AS m_feat_48, stddev_samp(feat_48) AS s_feat_48, min(feat_48) = max(feat_48) AS c_feat_48, avg(feat_49) AS m_feat_49, stddev_samp(feat_49) AS s_feat_49, min(feat_49) = max(feat_49) AS c_feat_49, avg(feat_50) AS m_feat_50, stddev_samp(feat_50) AS s_feat_50, min(feat_50) = max(feat_50) AS c_feat_50, avg(feat_51) AS m_feat_51, stddev_samp(feat_51) AS s_feat_51, min(feat_51) = max(feat_51) AS c_feat_51, avg(feat_52) AS m_feat_52, stddev_samp(feat_52) AS s_feat_52, min(feat_52) = max(feat_52) AS c_feat_52, avg(feat_53) AS m_feat_53, stddev_samp(feat_53) AS s_feat_53, min(feat_53) = max(feat_53) AS c_feat_53, avg(feat_54) AS m_feat_54, stddev_samp(feat_54) AS s_feat_54, min(feat_54) = max(feat_54) AS c_feat_54, avg(feat_55) AS m_feat_55, stddev_samp(feat_55) AS s_feat_55, min(feat_55) = max(feat_55) AS c_feat_55, avg(feat_56) AS m_feat_56, stddev_samp(feat_56) AS s_feat_56, min(feat_56) = max(feat_56) AS c_feat_56, avg(feat_57) AS m_feat_57, stddev_samp(feat_57) AS s_feat_57, min(feat_57) = max(feat_57) AS c_feat_57, avg(feat_58) AS m_feat_58, stddev_samp(feat_58) AS s_feat_58, min(feat_58) = max(feat_58) AS c_feat_58, avg(feat_59) AS m_feat_59, stddev_samp(feat_59) AS s_feat_59, min(feat_59) = max(feat_59) AS c_feat_59, avg(feat_60) AS m_feat_60, stddev_samp(feat_60) AS s_feat_60, min(feat_60) = max(feat_60) AS c_feat_60, avg(feat_61) AS m_feat_61, stddev_samp(feat_61) AS s_feat_61, min(feat_61) = max(feat_61) AS c_feat_61, avg(feat_62) AS m_feat_62, stddev_samp(feat_62) AS s_feat_62, min(feat_62) = max(feat_62) AS c_feat_62, avg(feat_63) AS m_feat_63, stddev_samp(feat_63) AS s_feat_63, min(feat_63) = max(feat_63) AS c_feat_63, avg(feat_64) AS m_feat_64, stddev_samp(feat_64) AS s_feat_64, min(feat_64) = max(feat_64) AS c_feat_64, avg(feat_65) AS m_feat_65, stddev_samp(feat_65) AS s_feat_65, min(feat_65) = max(feat_65) AS c_feat_65, avg(feat_66) AS m_feat_66, stddev_samp(feat_66) AS s_feat_66, min(feat_66) = max(feat_66) AS c_feat_66, avg(feat_67) AS m_feat_67, stddev_samp(feat_67) AS s_feat_67, min(feat_67) = max(feat_67) AS c_feat_67, avg(feat_68) AS m_feat_68, stddev_samp(feat_68) AS s_feat_68, min(feat_68) = max(feat_68) AS c_feat_68, avg(feat_69) AS m_feat_69, stddev_samp(feat_69) AS s_feat_69, min(feat_69) = max(feat_69) AS c_feat_69, avg(feat_70) AS m_feat_70, stddev_samp(feat_70) AS s_feat_70, min(feat_70) = max(feat_70) AS c_feat_70, avg(feat_71) AS m_feat_71, stddev_samp(feat_71) AS s_feat_71, min(feat_71) = max(feat_71) AS c_feat_71, avg(feat_72) AS m_feat_72, stddev_samp(feat_72) AS s_feat_72, min(feat_72) = max(feat_72) AS c_feat_72, avg(feat_73) AS m_feat_73, stddev_samp(feat_73) AS s_feat_73, min(feat_73) = max(feat_73) AS c_feat_73, avg(feat_74) AS m_feat_74, stddev_samp(feat_74) AS s_feat_74, min(feat_74) = max(feat_74) AS c_feat_74, avg(feat_75) AS m_feat_75, stddev_samp(feat_75) AS s_feat_75, min(feat_75) = max(feat_75) AS c_feat_75, avg(feat_76) AS m_feat_76, stddev_samp(feat_76) AS s_feat_76, min(feat_76) = max(feat_76) AS c_feat_76, avg(feat_77) AS m_feat_77, stddev_samp(feat_77) AS s_feat_77, min(feat_77) = max(feat_77) AS c_feat_77, avg(feat_78) AS m_feat_78, stddev_samp(feat_78) AS s_feat_78, min(feat_78) = max(feat_78) AS c_feat_78, avg(feat_79) AS m_feat_79, stddev_samp(feat_79) AS s_feat_79, min(feat_79) = max(feat_79) AS c_feat_79, avg(feat_80) AS m_feat_80, stddev_samp(feat_80) AS s_feat_80, min(feat_80) = max(feat_80) AS c_feat_80, avg(feat_81) AS m_feat_81, stddev_samp(feat_81) AS s_feat_81, min(feat_81) = max(feat_81) AS c_feat_81, avg(feat_82) AS m_feat_82, stddev_samp(feat_82) AS s_feat_82, min(feat_82) = max(feat_82) AS c_feat_82, avg(feat_83) AS m_feat_83, stddev_samp(feat_83) AS s_feat_83, min(feat_83) = max(feat_83) AS c_feat_83, avg(feat_84) AS m_feat_84, stddev_samp(feat_84) AS s_feat_84, min(feat_84) = max(feat_84) AS c_feat_84, avg(feat_85) AS m_feat_85, stddev_samp(feat_85) AS s_feat_85, min(feat_85) = max(feat_85) AS c_feat_85, avg(feat_86) AS m_feat_86, stddev_samp(feat_86) AS s_feat_86, min(feat_86) = max(feat_86) AS c_feat_86, avg(feat_87) AS m_feat_87, stddev_samp(feat_87) AS s_feat_87, min(feat_87) = max(feat_87) AS c_feat_87, avg(feat_88) AS m_feat_88, stddev_samp(feat_88) AS s_feat_88, min(feat_88) = max(feat_88) AS c_feat_88, avg(feat_89) AS m_feat_89, stddev_samp(feat_89) AS s_feat_89, min(feat_89) = max(feat_89) AS c_feat_89, avg(feat_90) AS m_feat_90, stddev_samp(feat_90) AS s_feat_90, min(feat_90) = max(feat_90) AS c_feat_90, avg(feat_91) AS m_feat_91, stddev_samp(feat_91) AS s_feat_91, min(feat_91) = max(feat_91) AS c_feat_91, avg(feat_92) AS m_feat_92, stddev_samp(feat_92) AS s_feat_92, min(feat_92) = max(feat_92) AS c_feat_92, avg(feat_93) AS m_feat_93, stddev_samp(feat_93) AS s_feat_93, min(feat_93) = max(feat_93) AS c_feat_93 FROM tr),
u AS (SELECT n, unnest([struct_pack(col := 'feat_1', mean := m_feat_1, std := s_feat_1, constant := c_feat_1), struct_pack(col := 'feat_2', mean := m_feat_2, std := s_feat_2, constant := c_feat_2), struct_pack(col := 'feat_3', mean := m_feat_3, std := s_feat_3, constant := c_feat_3), struct_pack(col := 'feat_4', mean := m_feat_4, std := s_feat_4, constant := c_feat_4), struct_pack(col := 'feat_5', mean := m_feat_5, std := s_feat_5, constant := c_feat_5), struct_pack(col := 'feat_6', mean := m_feat_6, std := s_feat_6, constant := c_feat_6), struct_pack(col := 'feat_7', mean := m_feat_7, std := s_feat_7, constant := c_feat_7), struct_pack(col := 'feat_8', mean := m_feat_8, std := s_feat_8, constant := c_feat_8), struct_pack(col := 'feat_9', mean := m_feat_9, std := s_feat_9, constant := c_feat_9), struct_pack(col := 'feat_10', mean := m_feat_10, std := s_feat_10, constant := c_feat_10), struct_pack(col := 'feat_11', mean := m_feat_11, std := s_feat_11, constant := c_feat_11), struct_pack(col := 'feat_12', mean := m_feat_12, std := s_feat_12, constant := c_feat_12), struct_pack(col := 'feat_13', mean := m_feat_13, std := s_feat_13, constant := c_feat_13), struct_pack(col := 'feat_14', mean := m_feat_14, std := s_feat_14, constant := c_feat_14), struct_pack(col := 'feat_15', mean := m_feat_15, std := s_feat_15, constant := c_feat_15), struct_pack(col := 'feat_16', mean := m_feat_16, std := s_feat_16, constant := c_feat_16), struct_pack(col := 'feat_17', mean := m_feat_17, std := s_feat_17, constant := c_feat_17), struct_pack(col := 'feat_18', mean := m_feat_18, std := s_feat_18, constant := c_feat_18), struct_pack(col := 'feat_19', mean := m_feat_19, std := s_feat_19, constant := c_feat_19), struct_pack(col := 'feat_20', mean := m_feat_20, std := s_feat_20, constant := c_feat_20), struct_pack(col := 'feat_21', mean := m_feat_21, std := s_feat_21, constant := c_feat_21), struct_pack(col := 'feat_22', mean := m_feat_22, std := s_feat_22, constant := c_feat_22), struct_pack(col := 'feat_23', mean := m_feat_23, std := s_feat_23, constant := c_feat_23), struct_pack(col := 'feat_24', mean := m_feat_24, std := s_feat_24, constant := c_feat_24), struct_pack(col := 'feat_25', mean := m_feat_25, std := s_feat_25, constant := c_feat_25), struct_pack(col := 'feat_26', mean := m_feat_26, std := s_feat_26, constant := c_feat_26), struct_pack(col := 'feat_27', mean := m_feat_27, std := s_feat_27, constant := c_feat_27), struct_pack(col := 'feat_28', mean := m_feat_28, std := s_feat_28, constant := c_feat_28), struct_pack(col := 'feat_29', mean := m_feat_29, std := s_feat_29, constant := c_feat_29), struct_pack(col := 'feat_30', mean := m_feat_30, std := s_feat_30, constant := c_feat_30), struct_pack(col := 'feat_31', mean := m_feat_31, std := s_feat_31, constant := c_feat_31), struct_pack(col := 'feat_32', mean := m_feat_32, std := s_feat_32, constant := c_feat_32), struct_pack(col := 'feat_33', mean := m_feat_33, std := s_feat_33, constant := c_feat_33), struct_pack(col := 'feat_34', mean := m_feat_34, std := s_feat_34, constant := c_feat_34), struct_pack(col := 'feat_35', mean := m_feat_35, std := s_feat_35, constant := c_feat_35), struct_pack(col := 'feat_36', mean := m_feat_36, std := s_feat_36, constant := c_feat_36), struct_pack(col := 'feat_37', mean := m_feat_37, std := s_feat_37, constant := c_feat_37), struct_pack(col := 'feat_38', mean := m_feat_38, std := s_feat_38, constant := c_feat_38), struct_pack(col := 'feat_39', mean := m_feat_39, std := s_feat_39, constant := c_feat_39), struct_pack(col := 'feat_40', mean := m_feat_40, std := s_feat_40, constant := c_feat_40), struct_pack(col := 'feat_41', mean := m_feat_41, std := s_feat_41, constant := c_feat_41), struct_pack(col := 'feat_42', mean := m_feat_42, std := s_feat_42, constant := c_feat_42), struct_pack(col := 'feat_43', mean := m_feat_43, std := s_feat_43, constant := c_feat_43), struct_pack(col := 'feat_44', mean := m_feat_44, std := s_feat_44, constant := c_feat_44), struct_pack(col := 'feat_45', mean := m_feat_45, std := s_feat_45, constant := c_feat_45), struct_pack(col := 'feat_46', mean := m_feat_46, std := s_feat_46, constant := c_feat_46), struct_pack(col := 'feat_47', mean := m_feat_47, std := s_feat_47, constant := c_feat_47), struct_pack(col := 'feat_48', mean := m_feat_48, std := s_feat_48, constant := c_feat_48), struct_pack(col := 'feat_49', mean := m_feat_49, std := s_feat_49, constant := c_feat_49), struct_pack(col := 'feat_50', mean := m_feat_50, std := s_feat_50, constant := c_feat_50), struct_pack(col := 'feat_51', mean := m_feat_51, std := s_feat_51, constant := c_feat_51), struct_pack(col := 'feat_52', mean := m_feat_52, std := s_feat_52, constant := c_feat_52), struct_pack(col := 'feat_53', mean := m_feat_53, std := s_feat_53, constant := c_feat_53), struct_pack(col := 'feat_54', mean := m_feat_54, std := s_feat_54, constant := c_feat_54), struct_pack(col := 'feat_55', mean := m_feat_55, std := s_feat_55, constant := c_feat_55), struct_pack(col := 'feat_56', mean := m_feat_56, std := s_feat_56, constant := c_feat_56), struct_pack(col := 'feat_57', mean := m_feat_57, std := s_feat_57, constant := c_feat_57), struct_pack(col := 'feat_58', mean := m_feat_58, std := s_feat_58, constant := c_feat_58), struct_pack(col := 'feat_59', mean := m_feat_59, std := s_feat_59, constant := c_feat_59), struct_pack(col := 'feat_60', mean := m_feat_60, std := s_feat_60, constant := c_feat_60), struct_pack(col := 'feat_61', mean := m_feat_61, std := s_feat_61, constant := c_feat_61), struct_pack(col := 'feat_62', mean := m_feat_62, std := s_feat_62, constant := c_feat_62), struct_pack(col := 'feat_63', mean := m_feat_63, std := s_feat_63, constant := c_feat_63), struct_pack(col := 'feat_64', mean := m_feat_64, std := s_feat_64, constant := c_feat_64), struct_pack(col := 'feat_65', mean := m_feat_65, std := s_feat_65, constant := c_feat_65), struct_pack(col := 'feat_66', mean := m_feat_66, std := s_feat_66, constant := c_feat_66), struct_pack(col := 'feat_67', mean := m_feat_67, std := s_feat_67, constant := c_feat_67), struct_pack(col := 'feat_68', mean := m_feat_68, std := s_feat_68, constant := c_feat_68), struct_pack(col := 'feat_69', mean := m_feat_69, std := s_feat_69, constant := c_feat_69), struct_pack(col := 'feat_70', mean := m_feat_70, std := s_feat_70, constant := c_feat_70), struct_pack(col := 'feat_71', mean := m_feat_71, std := s_feat_71, constant := c_feat_71), struct_pack(col := 'feat_72', mean := m_feat_72, std := s_feat_72, constant := c_feat_72), struct_pack(col := 'feat_73', mean := m_feat_73, std := s_feat_73, constant := c_feat_73), struct_pack(col := 'feat_74', mean := m_feat_74, std := s_feat_74, constant := c_feat_74), struct_pack(col := 'feat_75', mean := m_feat_75, std := s_feat_75, constant := c_feat_75), struct_pack(col := 'feat_76', mean := m_feat_76, std := s_feat_76, constant := c_feat_76), struct_pack(col := 'feat_77', mean := m_feat_77, std := s_feat_77, constant := c_feat_77), struct_pack(col := 'feat_78', mean := m_feat_78, std := s_feat_78, constant := c_feat_78), struct_pack(col := 'feat_79', mean := m_feat_79, std := s_feat_79, constant := c_feat_79), struct_pack(col := 'feat_80', mean := m_feat_80, std := s_feat_80, constant := c_feat_80), struct_pack(col := 'feat_81', mean := m_feat_81, std := s_feat_81, constant := c_feat_81), struct_pack(col := 'feat_82', mean := m_feat_82, std := s_feat_82, constant := c_feat_82), struct_pack(col := 'feat_83', mean := m_feat_83, std := s_feat_83, constant := c_feat_83), struct_pack(col := 'feat_84', mean := m_feat_84, std := s_feat_84, constant := c_feat_84), struct_pack(col := 'feat_85', mean := m_feat_85, std := s_feat_85, constant := c_feat_85), struct_pack(col := 'feat_86', mean := m_feat_86, std := s_feat_86, constant := c_feat_86), struct_pack(col := 'feat_87', mean := m_feat_87, std := s_feat_87, constant := c_feat_87), struct_pack(col := 'feat_88', mean := m_feat_88, std := s_feat_88, constant := c_feat_88), struct_pack(col := 'feat_89', mean := m_feat_89, std := s_feat_89, constant := c_feat_89), struct_pack(col := 'feat_90', mean := m_feat_90, std := s_feat_90, constant := c_feat_90), struct_pack(col := 'feat_91', mean := m_feat_91, std := s_feat_91, constant := c_feat_91), struct_pack(col := 'feat_92', mean := m_feat_92, std := s_feat_92, constant := c_feat_92), struct_pack(col := 'feat_93', mean := m_feat_93, std := s_feat_93, constant := c_feat_93)]) AS x FROM agg)
SELECT x.col AS column, n AS n_rows, x.mean AS mean, x.std AS std, x.constant AS constant FROM u
