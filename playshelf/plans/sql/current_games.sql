-- Each game once, at its greatest updated_at, with its UTC release date.
SELECT *, make_timestamp(first_release_date * 1000000)::DATE AS release_date
FROM games
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
