SELECT series_code, reference_date, value,
       if(reference_date < start_date, 'before', 'after') AS side,
       if(side = 'before', start_date - reference_date, reference_date - end_date)::INT
           AS days_outside
FROM observations JOIN series_windows USING (series_code)
WHERE reference_date NOT BETWEEN start_date AND end_date
