SELECT
    appearance_id,
    game_id,
    player_id,
    player_club_id,
    competition_id,
    date,
    goals,
    assists,
    yellow_cards,
    red_cards,
    minutes_played
FROM kept_appearances
