SELECT corpus, title, step, rank, links FROM rank_state
