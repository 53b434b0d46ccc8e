-- uses: promotion_labels
WITH labelled AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS label_days
    FROM promotion_labels WHERE label IS NOT NULL
)
SELECT a.label AS label_a, b.label AS label_b, count(*) AS days_together,
       a.label_days AS days_a, b.label_days AS days_b,
       count(*) * (SELECT count(DISTINCT (team_abbr, local_date)) FROM labelled)
           / (days_a * days_b) AS lift
FROM labelled a JOIN labelled b USING (team_abbr, local_date)
WHERE a.label < b.label GROUP BY label_a, label_b, days_a, days_b HAVING count(*) >= 3
