SELECT coalesce(['retained', 'churned'][s.is_churn + 1], 'none') AS supplied,
       coalesce(['retained', 'churned'][w.is_churn + 1], 'none') AS by_window,
       coalesce(['retained', 'churned'][g.is_churn + 1], 'none') AS by_gap,
       count(*) AS users, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM churn_labels s
FULL JOIN {label_by_window} w USING (msno)
FULL JOIN {label_by_gap} g USING (msno)
GROUP BY 1, 2, 3
