-- The age band that a002 falls in.
list_transform([{{age_in_years}}], lambda age: CASE
    WHEN age < 15 THEN '0-14' WHEN age < 25 THEN '15-24' WHEN age < 40 THEN '25-39'
    WHEN age < 60 THEN '40-59' WHEN age >= 60 THEN '60+'
END)[1]
