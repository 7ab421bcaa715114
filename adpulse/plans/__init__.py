"""Jobs over a folder of tables: each takes (session, folder) and returns a DataFrame."""
