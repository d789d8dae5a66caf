SELECT * EXCLUDE (payload) FROM lines
