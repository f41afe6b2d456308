SELECT gvkey, lpermno AS permno, linktype, linkprim, linkdt, linkenddt
FROM company_links
WHERE linktype LIKE 'L%' AND linkprim IN ('C', 'P')
