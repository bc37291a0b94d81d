"""Reports on cohorts, activity, customers, products and data quality."""
