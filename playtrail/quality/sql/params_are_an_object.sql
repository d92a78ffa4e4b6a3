-- DuckDB's parser also accepts trailing commas, NaN and Infinity, so those are looked for outside strings.
json_valid(_params) AND regexp_matches(_params, '^[ \t\r\n]*[{]') AND NOT regexp_matches(
    regexp_replace(_params, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[]}]|nan|inf'
)
