-- Once it has caught up, the stream holds what the batch job returns.
SELECT * FROM {payment_summary}
