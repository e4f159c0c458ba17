SELECT business_id, geolocation_id FROM bridge
