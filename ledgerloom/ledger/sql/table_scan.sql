SELECT * FROM gl_lines
