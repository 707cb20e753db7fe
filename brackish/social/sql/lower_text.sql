-- The column `text` in Unicode's full lower case. DuckDB's own knows neither the dotted I nor the final sigma.
lower(regexp_replace(
    regexp_replace(
        replace(text, 'İ', 'i̇'),
        '([\p{Lu}\p{Ll}\p{Lt}][\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:’]*)Σ([\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:’]*$)',
        '\1ς\2'
    ),
    '([\p{Lu}\p{Ll}\p{Lt}][\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:’]*)Σ'
        || '([\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:’]*[^\p{Lu}\p{Ll}\p{Lt}\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:’])',
    '\1ς\2',
    'g'
))
