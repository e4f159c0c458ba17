SELECT business_id, day::TIMESTAMP AS date, checkin_count::INT AS checkins_count FROM checkin_days
