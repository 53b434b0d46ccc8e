-- ICU adds three-letter codes and SystemV names to the IANA ones.
SELECT name FROM pg_timezone_names()
WHERE name NOT LIKE 'SystemV/%' AND name <> 'Factory'
  AND (length(name) <> 3 OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC',
                                     'ROK', 'UCT', 'UTC', 'WET'))
