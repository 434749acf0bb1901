-- uses: distinct_triples
SELECT s AS asset_iri, p, o AS email, if(count(address) = 0, 'unknown', 'inactive') AS reason
FROM distinct_triples
LEFT JOIN (SELECT unnest(emails).value AS address, active FROM user_directory) ON ascii_lower(address) = ascii_lower(o)
WHERE p LIKE '%Email' AND p <> '{ns}userEmail' AND contains(o, '@')
GROUP BY s, p, o
HAVING count(*) FILTER (active) = 0
