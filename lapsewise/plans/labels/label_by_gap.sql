SELECT msno, anchor_date, anchor_expiry, (count(made) = 0)::INTEGER AS is_churn
FROM {anchors_and_renewals}
WHERE known_after_release = 2 AND target_month = DATE '2017-02-01'
GROUP BY msno, anchor_date, anchor_expiry
