"""Jobs and queries: each takes a session and a folder of tables."""
