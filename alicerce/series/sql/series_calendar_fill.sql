WITH calendar AS (
    SELECT series_code,
           unnest(generate_series(min(reference_date), max(reference_date), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM series_days WHERE frequency = 'daily' GROUP BY series_code
)
SELECT c.series_code, calendar_date, reference_date AS observed_on, value
FROM calendar c
ASOF JOIN series_days d ON c.series_code = d.series_code AND calendar_date >= reference_date
