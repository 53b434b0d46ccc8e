SELECT DISTINCT team_abbr, game_date_local AS local_date,
       nullif(translate(trim(if(trim(short_desc, ' ') <> '', short_desc, event), ' '),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS label
FROM promotions WHERE team_abbr IS NOT NULL AND game_date_local IS NOT NULL
