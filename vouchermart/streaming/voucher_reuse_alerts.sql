-- Timely redemptions and refunds within seven days after a timely redemption of the same voucher.
WITH timely AS (
    SELECT DISTINCT orderlineid, status, changedat
    FROM voucher_event
    WHERE receivedat::HUGEINT - changedat BETWEEN 0 AND 259200000 AND status IN (15, 16)
)
SELECT
    later.orderlineid,
    later.changedat,
    if(later.status = 15, 'REDEEMED_AGAIN', 'REFUNDED_AFTER_USE') AS finding,
    max(earlier.changedat) AS redeemedat
FROM timely AS later
JOIN timely AS earlier
    ON earlier.orderlineid = later.orderlineid
    AND earlier.status = 15
    AND later.changedat::HUGEINT - earlier.changedat BETWEEN 1 AND 604800000
GROUP BY ALL
