SELECT unnest([
    'games', 'popularity_primitives', 'popularity_types', 'external_game_sources',
    'game_statuses', 'game_types', 'genres', 'platforms'
]) AS resource
