"""The lake: cleansed silver and merged gold tables, one row per flight."""
