SELECT * FROM fuel_stops
