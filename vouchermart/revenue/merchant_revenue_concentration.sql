-- Earning merchants by revenue, with cumulative share and tier.
WITH earning AS (
    SELECT merchantid, sum(line_gr) AS earned
    FROM ${paid_lines}
    WHERE merchantid IS NOT NULL
    GROUP BY merchantid
    HAVING earned > 0
), ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS revenue_rank,
        sum(earned) OVER best_first AS so_far,
        sum(earned) OVER () AS overall
    FROM earning
    WINDOW best_first AS (ORDER BY earned DESC, merchantid)
)
SELECT
    merchantid,
    earned::DECIMAL(18, 4) AS gr,
    revenue_rank,
    so_far::DECIMAL(18, 4) AS cumulative_gr,
    so_far::DOUBLE / overall AS cumulative_share,
    CASE
        WHEN so_far - earned < 0.80 * overall THEN 'A'
        WHEN so_far - earned < 0.95 * overall THEN 'B'
        ELSE 'C'
    END AS tier
FROM ranked
