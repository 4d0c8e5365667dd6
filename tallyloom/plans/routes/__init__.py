"""Road distances, nearest-neighbour routes and business trip mileage."""
