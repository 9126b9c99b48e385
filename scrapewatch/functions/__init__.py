"""Column expressions shared by the scrapewatch jobs."""
