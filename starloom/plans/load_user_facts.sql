SELECT * EXCLUDE (edition) FROM user_facts WHERE edition = 'source'
