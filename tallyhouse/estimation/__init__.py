"""Survey weights, standard errors and models.

All variables are categorical, so Spark first aggregates respondents into counts per distinct
response pattern. Iterative fitting then runs on those counts without rescanning respondent rows.
"""
