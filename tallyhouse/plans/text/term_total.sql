SELECT term, coalesce(sum(cnt), 0)::BIGINT AS total
FROM (VALUES ('the'), ('CIÓN'), ('qzxqzx')) AS terms (term)
LEFT JOIN ({{word_count}}) ON contains(lower(word), lower(term))
GROUP BY term
