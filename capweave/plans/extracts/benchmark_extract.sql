SELECT * FROM msix WHERE caldt BETWEEN DATE '1965-01-29' AND DATE '2022-12-31'
