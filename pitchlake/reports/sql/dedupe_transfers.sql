SELECT player_id, transfer_date, from_club_name, to_club_name,
    max(t.transfer_fee) AS transfer_fee,
    max(t.market_value_in_eur) AS market_value_in_eur,
    count(*) AS reports,
    coalesce(sum(t.transfer_fee) FILTER (t.transfer_fee > 0) - max(t.transfer_fee), 0)::BIGINT
        AS overcounted_fee
FROM stage_transfers t
GROUP BY ALL
