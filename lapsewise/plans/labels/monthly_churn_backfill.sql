SELECT target_month, msno, anchor_expiry, (count(made) = 0)::INTEGER AS is_churn
FROM {anchors_and_renewals}
WHERE known_after_release = 2 AND target_month BETWEEN DATE '2015-02-01' AND DATE '2017-02-01'
GROUP BY target_month, msno, anchor_expiry
