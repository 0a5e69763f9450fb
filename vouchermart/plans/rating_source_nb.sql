-- Daily in-house averages of the merchants without an external review.
SELECT * EXCLUDE (rating_count, rating_sum)
FROM ${daily_averages}
ANTI JOIN ${rating_source_zt} USING (merchantid)
