"""Loading, primary key enforcement, auditing and CSV import/export for the trips table."""
