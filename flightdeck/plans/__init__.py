"""Ready jobs: functions of a session and the folder holding the tables, returning DataFrames."""
