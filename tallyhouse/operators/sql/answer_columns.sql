{{symptom_columns}}, {{care_columns}}, {{benefit_columns}}
