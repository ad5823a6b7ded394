SELECT url, regexp_replace(replace(url, '%20', ' '), '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS norm_url
FROM card_frontier
