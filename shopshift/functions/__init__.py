"""Column functions shared by the migration jobs."""
