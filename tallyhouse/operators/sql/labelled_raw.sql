-- Every raw row, with its period and labels beside its own columns.
SELECT *, {{period_columns}}, {{label_columns}} FROM survey_raw
