-- uses: map_query_history
SELECT DISTINCT * FROM map_query_history
