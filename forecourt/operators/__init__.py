"""General-purpose DataFrame transformations used by the reports and jobs."""
