-- uses: index_method_a, index_method_b
SELECT * FROM index_method_a JOIN index_method_b USING (date)
