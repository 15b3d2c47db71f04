"""Report tables for the dashboards. Counts are unweighted, and nulls form their own group."""
