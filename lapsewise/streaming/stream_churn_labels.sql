SELECT msno, anchor_expiry, min(made) AS renewed_on, (count(made) = 0)::INTEGER AS is_churn
FROM {anchors_and_renewals}
WHERE known_after_release = 1 AND target_month = DATE '2017-02-01'
GROUP BY msno, anchor_expiry
