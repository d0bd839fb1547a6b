SELECT line_id, corpus, page FROM dump_lines
