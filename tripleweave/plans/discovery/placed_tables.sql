-- The listed tables whose schema is listed too, and which thus have a catalog in the graph.
-- uses: listed_tables, listed_schemata
SELECT DISTINCT table_iri, schema_iri, catalog_iri
FROM listed_tables SEMI JOIN listed_schemata USING (schema_iri)
