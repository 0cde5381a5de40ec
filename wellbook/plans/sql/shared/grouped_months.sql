-- uses: well_months, filings as named_rows, name_groups
SELECT w.*, empresa_grupo FROM well_months w JOIN name_groups ON name = empresa
