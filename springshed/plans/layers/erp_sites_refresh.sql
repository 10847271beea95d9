SELECT * FROM site_row
