"""Reading tables, running SQL, exporting CSV and storing table versions."""
