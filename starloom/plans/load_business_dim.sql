SELECT business_id, address, categories, is_open, latitude, longitude, name, postal_code, hours.*
FROM businesses
