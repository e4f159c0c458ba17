SELECT * FROM business_versions
