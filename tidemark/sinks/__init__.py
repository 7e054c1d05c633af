"""Writers: lake folders, versioned control tables, catalog tables and delimited exports."""
