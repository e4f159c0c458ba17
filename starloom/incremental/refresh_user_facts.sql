SELECT * EXCLUDE (edition) FROM user_facts WHERE edition = 'current' AND year IS NOT NULL
