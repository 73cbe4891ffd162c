SELECT msno, is_churn,
       steps[1][6] AS week_01, steps[2][6] AS week_02, steps[3][6] AS week_03,
       steps[4][6] AS week_04, steps[5][6] AS week_05, steps[6][6] AS week_06,
       steps[7][6] AS week_07, steps[8][6] AS week_08, steps[9][6] AS week_09,
       steps[10][6] AS week_10, steps[11][6] AS week_11, steps[12][6] AS week_12,
       steps[13][6] AS week_13, steps[14][6] AS week_14, steps[15][6] AS week_15,
       steps[16][6] AS week_16, steps[17][6] AS week_17, steps[18][6] AS week_18,
       steps[19][6] AS week_19, steps[20][6] AS week_20, steps[21][6] AS week_21,
       steps[22][6] AS week_22, steps[23][6] AS week_23, steps[24][6] AS week_24,
       steps[25][6] AS week_25, steps[26][6] AS week_26, steps[27][6] AS week_27,
       steps[28][6] AS week_28, steps[29][6] AS week_29, steps[30][6] AS week_30,
       steps[31][6] AS week_31
FROM {weekly_sequences}
LEFT JOIN churn_labels USING (msno)
