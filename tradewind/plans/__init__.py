"""Jobs: each takes a session and the folder of tables and returns its result DataFrame."""
