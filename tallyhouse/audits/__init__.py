"""Read-only audits that report what a job would reject, drop or change."""
