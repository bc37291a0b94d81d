"""Jobs for reading, auditing, migrating and erasing data in archived CSV snapshots of the customer log."""
