SELECT msno, is_churn,
       [coalesce(bd_scaled, 0), gender_male, gender_unknown, coalesce(reg_days_scaled, 0)]
           || registered_via_flags || city_flags AS member_vector,
       weekly.steps AS weekly_steps, monthly.steps AS monthly_steps
FROM churn_labels
JOIN {member_matrix} USING (msno)
JOIN {weekly_sequences} weekly USING (msno)
JOIN {monthly_sequences} monthly USING (msno)
