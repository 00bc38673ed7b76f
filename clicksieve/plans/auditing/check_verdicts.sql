SELECT * EXCLUDE (position) FROM verdicts
