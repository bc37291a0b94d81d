"""Identity resolution: link email addresses that belong to the same person."""
