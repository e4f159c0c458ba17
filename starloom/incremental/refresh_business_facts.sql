SELECT * EXCLUDE (edition) FROM business_facts WHERE edition = 'current'
