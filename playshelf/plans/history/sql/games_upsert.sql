WITH kept AS (
    SELECT * FROM games_history
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, load_id DESC) = 1
),
incoming AS (SELECT * EXCLUDE (release_date) FROM ${current_games}),
actions AS (
    SELECT id, CASE
        WHEN kept.updated_at IS NULL THEN 'inserted'
        WHEN incoming.updated_at > kept.updated_at THEN 'updated'
        WHEN incoming.updated_at = kept.updated_at THEN 'unchanged'
        WHEN incoming.updated_at < kept.updated_at THEN 'stale'
        ELSE 'absent'
    END AS action
    FROM kept FULL JOIN incoming USING (id)
)
SELECT * FROM incoming JOIN actions USING (id) WHERE action IN ('inserted', 'updated')
UNION ALL BY NAME
SELECT * FROM kept JOIN actions USING (id) WHERE action NOT IN ('inserted', 'updated')
