SELECT * FROM geodesic_vertex
