SELECT * FROM permit_layer_row
