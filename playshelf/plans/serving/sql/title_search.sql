SELECT DISTINCT search, id, name
FROM (
    SELECT id, name, lower_name,
        unnest(['DRAGON', 'r.d ', '^the .* of za', ' (ii|[0-9]+):', 'ÉLAN', 'Тихая']) AS search
    FROM games JOIN ${lower_names} USING (name)
)
WHERE regexp_matches(lower_name, lower(search))
