SELECT msno, anchor_date, anchor_expiry, made AS transaction_date,
       expires AS membership_expire_date, (made - anchor_expiry)::INTEGER AS days_after_expiry
FROM {anchors_and_renewals}
WHERE known_after_release = 2 AND target_month = DATE '2017-02-01' AND made IS NOT NULL
