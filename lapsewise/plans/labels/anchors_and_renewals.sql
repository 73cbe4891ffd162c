-- Every month's anchors, each with the purchases that renew it, as known after each release.
WITH purchases AS (
    SELECT unnest(range(release_no, 3)) AS known_after_release, msno, made, expires
    FROM {dated_payments}
    WHERE is_cancel = 0 AND made IS NOT NULL AND expires IS NOT NULL),
anchors AS (
    SELECT known_after_release, msno, date_trunc('month', expires)::DATE AS target_month,
           made AS anchor_date, expires AS anchor_expiry
    FROM purchases
    WHERE made < date_trunc('month', expires)
    QUALIFY row_number() OVER (
        PARTITION BY known_after_release, msno, target_month ORDER BY made DESC, expires DESC) = 1)
SELECT a.*, p.made, p.expires
FROM anchors a
LEFT JOIN purchases p
    ON p.known_after_release = a.known_after_release AND p.msno = a.msno
   AND p.made >= anchor_date AND p.made < anchor_expiry + 30 AND p.expires > anchor_expiry
