SELECT * FROM grid_cover
