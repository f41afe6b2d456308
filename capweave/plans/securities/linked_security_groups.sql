-- uses: link_extract
-- Each security adopts the smallest id among its companies' securities until none changes.
WITH RECURSIVE ties AS (
    SELECT permno, 'permco ' || permco AS company FROM msf
    UNION SELECT permno, 'gvkey ' || gvkey FROM link_extract WHERE permno IS NOT NULL
), smallest (permno, group_id) USING KEY (permno) AS (
    SELECT DISTINCT permno, permno FROM ties
    UNION ALL
    SELECT ties.permno, min(offered)
    FROM (
        SELECT company, min(group_id) AS offered FROM smallest JOIN ties USING (permno) GROUP BY 1
    )
    JOIN ties USING (company)
    JOIN recurring.smallest AS known ON known.permno = ties.permno AND offered < known.group_id
    GROUP BY ties.permno
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM smallest
