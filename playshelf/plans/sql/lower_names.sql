-- Every name in full Unicode lower case; DuckDB's lower() knows neither the final sigma nor the dotted I.
SELECT DISTINCT
    name,
    lower(replace(regexp_replace(name, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i' || chr(775)))
        AS lower_name
FROM games
