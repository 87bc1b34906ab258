SELECT line
FROM (SELECT unnest(regexp_extract_all(text, '[^\r\n]+')) AS line FROM documents)
WHERE contains(lower(line), 'the')
