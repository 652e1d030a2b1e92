"""Business rules, schemas and CSV exports for the eleven standard fuel reports."""
