-- uses: schedule_events
WITH listed AS (
    SELECT * EXCLUDE (competitions), unnest(competitions) AS competition,
           (generate_subscripts(competitions, 1) - 1)::INT AS comp_pos
    FROM schedule_events
), opened AS (
    SELECT *,
           (competition ->> 'competitors')::JSON::JSON[] AS competitors,
           list_filter(competitors, lambda c: (c ->> '$.team.abbreviation') = abbr) AS own,
           list_filter(competitors,
                       lambda c: (c ->> '$.team.abbreviation') IS DISTINCT FROM abbr) AS other,
           list_aggregate(competition ->> '$.notes[*].headline', 'string_agg', chr(10)) AS headlines
    FROM listed
)
SELECT doc_id, event_pos, comp_pos, abbr, newest, game_id, game_dt, short_name, settled,
       CASE WHEN regexp_matches(headlines, '[^\pZ\t-\r\x{85}]') THEN headlines END AS notes,
       competition ->> '$.venue.fullName' AS venue_name,
       (competition ->> 'attendance')::BIGINT AS attendance,
       (competition ->> 'neutralSite')::BOOLEAN AS neutral_site,
       len(competitors)::INT AS competitor_count,
       coalesce(len(own) = 1 AND len(other) = 1, false) AS paired,
       own[1] ->> 'homeAway' AS home_away,
       (own[1] ->> '$.score.value')::DOUBLE AS own_value,
       (other[1] ->> '$.score.value')::DOUBLE AS other_value,
       try_cast(regexp_extract(own[1] ->> 'id', '^-?\d+$') AS BIGINT) AS team_id,
       own[1] ->> '$.team.abbreviation' AS team_abbr,
       trunc(own_value)::BIGINT AS score,
       try_cast(regexp_extract(other[1] ->> 'id', '^-?\d+$') AS BIGINT) AS opponent_team_id,
       other[1] ->> '$.team.abbreviation' AS opponent_team_abbr,
       trunc(other_value)::BIGINT AS opponent_score,
       abs(score) + abs(opponent_score) = 0 AS canceled,
       CASE WHEN NOT canceled THEN score > opponent_score END AS winner
FROM opened
