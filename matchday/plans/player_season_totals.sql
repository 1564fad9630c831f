SELECT season, player_id, arg_max(name, minutes * 1e12 - team_id) AS name, count(*) AS clubs,
       sum(played) AS played, sum(minutes) AS minutes, sum(shots) AS shots, sum(goals) AS goals,
       sum(assists) AS assists, sum(yellow_cards) AS yellow_cards, sum(red_cards) AS red_cards
FROM players GROUP BY season, player_id
