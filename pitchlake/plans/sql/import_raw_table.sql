SELECT *
FROM player_valuations_raw
