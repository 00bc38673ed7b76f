SELECT * FROM sound_lines
