"""Data quality: source validation, report rule audits and name standardization."""
