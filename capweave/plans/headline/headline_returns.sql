-- uses: index_approximations
-- The official return and those of both methods, in long form.
SELECT date, spindx, name, ret
FROM index_approximations
UNPIVOT INCLUDE NULLS (ret FOR name IN (sprtrn, ret_approx_a, ret_approx_b))
