SELECT user_id, name, member_since FROM raw_users
