-- Daily in-house averages, with their counts, of the merchants without an external review.
SELECT *
FROM ${daily_averages}
ANTI JOIN ${rating_source_zt} USING (merchantid)
