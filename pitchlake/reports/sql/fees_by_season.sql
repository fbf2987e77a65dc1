SELECT year(transfer_date - INTERVAL 6 MONTH) AS season, count(*) AS paid_transfers,
    sum(transfer_fee)::BIGINT AS fees
FROM stage_transfers
WHERE transfer_fee > 0
GROUP BY ALL
