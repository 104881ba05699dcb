SELECT * FROM corroboration_mart
