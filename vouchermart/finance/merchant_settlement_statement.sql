-- The sales of each merchant and month by whether they are due, and what is owed for them.
WITH entries AS (
    SELECT
        *,
        date_trunc('month', order_date)::DATE AS order_month,
        CASE
            WHEN order_status IN ('Refunded', 'Cancelled') THEN 'reversed'
            WHEN order_status = 'Redeemed' THEN 'due'
            WHEN order_status = 'Accepted' AND dealid IN (
                SELECT _id FROM deal
                EXCEPT
                SELECT _id FROM deal, unnest(units) AS u(unit) WHERE unit.contracttype = 'PAL'
            ) THEN 'due'
            ELSE 'held'
        END AS state
    FROM ${voucher_ledger}
), months AS (
    SELECT
        merchantid,
        order_month,
        count(*) AS voucher_count,
        sum(gb)::DECIMAL(18, 2) AS sold_value,
        sum(if(state = 'reversed', gb, 0))::DECIMAL(18, 2) AS reversed_value,
        sum(if(state = 'held', gb, 0))::DECIMAL(18, 2) AS held_value,
        sum(if(state = 'due', gb, 0))::DECIMAL(18, 2) AS due_value,
        sum(if(state = 'due', gr, 0))::DECIMAL(18, 4) AS commission_charged,
        sum(if(state = 'due', merchant_cashback_share, 0))::DECIMAL(18, 2) AS cashback_charged,
        (due_value - commission_charged - cashback_charged)::DECIMAL(18, 4) AS owed
    FROM entries
    GROUP BY merchantid, order_month
)
SELECT
    *, sum(owed) OVER (PARTITION BY merchantid ORDER BY order_month NULLS FIRST)::DECIMAL(18, 4)
        AS owed_to_date
FROM months
