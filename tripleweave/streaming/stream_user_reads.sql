-- uses: user_table_reads
SELECT * FROM user_table_reads
