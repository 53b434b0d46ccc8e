-- uses: build_dimensions
SELECT venue_id, venue_name AS name, capacity, indoor, grass, city, state, zipcode
FROM build_dimensions
