"""Reports on events, persons, logs and files, as functions that return a DataFrame."""
