SELECT job_card, url FROM card_frontier
