SELECT geolocation_id, state, city FROM locations
