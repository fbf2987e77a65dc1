SELECT club_id, length(outcomes) AS games,
    list_max([length(run) FOR run IN regexp_split_to_array(outcomes, '[DL]')]) AS longest_winning,
    list_max([length(run) FOR run IN split(outcomes, 'L')]) AS longest_unbeaten,
    list_max([length(run) FOR run IN regexp_split_to_array(outcomes, '[WD]')]) AS longest_losing,
    length(split(outcomes, 'L')[-1]) AS current_unbeaten
FROM (
    SELECT club_id, string_agg(outcome, '' ORDER BY date, game_id) AS outcomes
    FROM club_results
    GROUP BY club_id
)
