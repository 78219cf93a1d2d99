-- uses: hybrid_extract, classify_extract
SELECT h.*, c.comments
FROM hybrid_extract h JOIN classify_extract c USING (mem_cod_num)
