-- Relations that the plain SQL statements of the jobs have in common.
WITH
businesses AS (SELECT DISTINCT * FROM raw_business),

located AS (SELECT * FROM businesses WHERE city <> '' AND state IS NOT NULL),

locations AS (
    SELECT row_number() OVER (ORDER BY state NULLS FIRST, city)::INT AS geolocation_id, state, city
    FROM (SELECT DISTINCT state, city FROM businesses WHERE city <> '')
),

bridge AS (SELECT business_id, geolocation_id FROM located JOIN locations USING (state, city)),

dated_reviews AS (SELECT *, year(date)::INT AS year FROM raw_reviews WHERE date IS NOT NULL),

current_reviews AS (
    SELECT * EXCLUDE (changed_at)
    FROM (SELECT * EXCLUDE (text) FROM raw_reviews UNION ALL BY NAME FROM review_feed)
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),

-- Facts are stated once for two editions of the reviews: before and after the review feed.
review_editions AS (
    SELECT *, year(date)::INT AS year
    FROM (
        SELECT 'source' AS edition, * EXCLUDE (text) FROM raw_reviews
        UNION ALL BY NAME
        SELECT 'current' AS edition, * EXCLUDE (change_id) FROM current_reviews)
),

review_lengths AS (
    SELECT *,
        coalesce(len(regexp_extract_all(text, '[^\pZ\t-\r\x1c-\x1f\x85]+')), 0)::INT AS word_count
    FROM raw_reviews
),

business_lines AS (
    SELECT *, false AS is_late FROM business_feed UNION ALL SELECT *, true FROM late_business_feed
),

business_fields AS (
    SELECT is_late, line_id, path, json_type(object, '$.' || path) AS kind,
        json_extract_string(object, '$.' || path) AS value
    FROM (SELECT *, if(json_valid(line), line, NULL) AS object FROM business_lines),
        unnest([
            'business_id', 'name', 'address', 'city', 'state', 'postal_code', 'latitude',
            'longitude', 'is_open', 'categories', 'hours.monday', 'hours.tuesday',
            'hours.wednesday', 'hours.thursday', 'hours.friday', 'hours.saturday', 'hours.sunday'
        ]) AS paths (path)
),

delivered_businesses AS (
    SELECT is_late, line_id, received_at,
        texts['business_id'] AS business_id, texts['address'] AS address, texts['city'] AS city,
        texts['state'] AS state, texts['categories'] AS categories, integers['is_open'] AS is_open,
        numbers['latitude'] AS latitude, numbers['longitude'] AS longitude, texts['name'] AS name,
        texts['postal_code'] AS postal_code, texts['hours.friday'] AS friday,
        texts['hours.monday'] AS monday, texts['hours.saturday'] AS saturday,
        texts['hours.sunday'] AS sunday, texts['hours.thursday'] AS thursday,
        texts['hours.tuesday'] AS tuesday, texts['hours.wednesday'] AS wednesday
    FROM business_lines JOIN (
        SELECT is_late, line_id,
            map(list(path), list(if(kind = 'VARCHAR', value, NULL))) AS texts,
            map(list(path), list(if(kind LIKE '%INT', try_cast(value AS BIGINT), NULL)))
                AS integers,
            map(list(path), list(if(kind LIKE '%INT' OR kind = 'DOUBLE', value::DOUBLE, NULL)))
                AS numbers
        FROM business_fields
        GROUP BY is_late, line_id) USING (is_late, line_id)
    WHERE texts['business_id'] IS NOT NULL
),

business_records AS (SELECT * EXCLUDE (is_late) FROM delivered_businesses WHERE NOT is_late),

all_business_records AS (FROM businesses UNION ALL BY NAME FROM delivered_businesses),

current_users AS (
    SELECT user_id, name, member_since
    FROM (FROM raw_users UNION ALL BY NAME FROM user_feed)
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),

loaded_reviews AS (
    SELECT * EXCLUDE (text) FROM raw_reviews
    WHERE (user_id IS NULL OR user_id IN (SELECT user_id FROM raw_users))
        AND (business_id IS NULL OR business_id IN (SELECT business_id FROM businesses))
),

business_versions AS (
    SELECT business_id, (row_number() OVER timeline)::INT AS version, name, address, city, state,
        is_open, received_at AS valid_from, lead(received_at) OVER timeline AS valid_to
    FROM (
        SELECT *, to_json([name, address, city, state, is_open::VARCHAR]) AS tracked
        FROM (FROM businesses UNION ALL BY NAME FROM business_records)
        QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (
            PARTITION BY business_id ORDER BY received_at NULLS FIRST, line_id))
    WINDOW timeline AS (PARTITION BY business_id ORDER BY received_at NULLS FIRST, line_id)
),

tip_fields AS (
    SELECT line_id, received_at,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),){5}') THEN [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM tip_feed
),

-- Tips and check-in pieces as text, in one relation so that each conversion is stated once.
text_values AS (
    SELECT 'tip' AS origin, * FROM raw_tips
    UNION ALL BY NAME
    SELECT 'tip_line' AS origin, line_id, received_at, fields[1] AS user_id,
        fields[2] AS business_id, fields[3] AS text, fields[4] AS date,
        fields[5] AS compliment_count
    FROM tip_fields
    WHERE fields IS NOT NULL
        AND fields IS DISTINCT FROM ['user_id', 'business_id', 'text', 'date', 'compliment_count']
    UNION ALL BY NAME
    SELECT 'checkin' AS origin, business_id, unnest(string_split(date, ',')) AS date
    FROM raw_checkins
),

converted AS (
    SELECT * EXCLUDE (date, compliment_count),
        trim(date, ' ') AS date_text,
        trim(compliment_count, ' ') AS count_text,
        CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND date_text NOT LIKE '0000%' THEN try_cast(date_text AS TIMESTAMP) END AS date,
        CASE WHEN regexp_full_match(count_text, '[+-]?\d+(\.\d+)?')
            THEN try_cast(split_part(count_text, '.', 1) AS INT) END AS compliment_count
    FROM text_values
),

checkin_pieces AS (
    SELECT business_id, date AS time, date::DATE AS day, len(date_text) > 10 AS has_clock
    FROM converted
    WHERE origin = 'checkin'
),

checkins AS (SELECT * FROM checkin_pieces WHERE time IS NOT NULL),

checkin_days AS (
    SELECT business_id, day, count(time) AS checkin_count FROM checkin_pieces GROUP BY ALL
),

kept_tips AS (
    SELECT * FROM converted
    WHERE origin <> 'checkin' AND user_id <> '' AND business_id IN (SELECT business_id FROM located)
),

review_words AS (
    SELECT DISTINCT review_id, word
    FROM raw_keywords, unnest(keywords) AS phrases (phrase),
        unnest(string_split(lower(phrase), ' ')) AS words (word)
    WHERE word <> ''
),

business_years AS (
    SELECT edition, business_id, year, count(*) AS review_count, avg(stars) AS stars,
        flatten(list(coalesce(keywords, []))) AS phrases
    FROM review_editions LEFT JOIN raw_keywords USING (review_id)
    WHERE year IS NOT NULL
    GROUP BY ALL
),

top_words AS (
    SELECT edition, business_id, year, word, count(*) AS word_count,
        row_number() OVER (
            PARTITION BY edition, business_id, year ORDER BY count(*) DESC, word)::INT AS word_rank
    FROM (
        SELECT *, unnest(string_split(
            coalesce(list_aggregate(list_distinct(phrases), 'string_agg', ' '), ''), ' ')) AS word
        FROM business_years)
    GROUP BY edition, business_id, year, word
    QUALIFY word_rank <= 15
),

business_facts AS (
    SELECT edition, business_id, geolocation_id, year, review_count, stars,
        list(word ORDER BY word_rank) AS keywords
    FROM business_years
    JOIN bridge USING (business_id)
    JOIN top_words USING (edition, business_id, year)
    GROUP BY ALL
),

user_review_years AS (
    SELECT edition, user_id, year, count(*) AS review_count,
        -- Half up to two decimals, in integers because a double would miss some halves.
        sign(sum(stars)) * ((200 * abs(sum(stars)) + count(stars)) // (2 * count(stars))) / 100
            AS average_stars,
        count(DISTINCT business_id) AS business_count,
        sum(cool::BIGINT + funny + useful)::BIGINT AS reactions_count
    FROM review_editions
    GROUP BY ALL
),

user_tip_years AS (
    SELECT user_id, year(date)::INT AS year, sum(compliment_count)::BIGINT AS compliment_count,
        count(*) AS tip_count
    FROM kept_tips
    WHERE origin = 'tip' AND date IS NOT NULL
    GROUP BY ALL
),

user_facts AS (
    SELECT edition, user_id, year,
        coalesce(review_count, 0) AS review_count,
        coalesce(average_stars, 0) AS average_stars,
        coalesce(business_count, 0) AS business_count,
        coalesce(reactions_count, 0) AS reactions_count,
        coalesce(compliment_count, 0) AS compliment_count,
        coalesce(tip_count, 0) AS tip_count
    FROM (SELECT user_id, unnest(['source', 'current']) AS edition FROM raw_users)
    LEFT JOIN user_review_years USING (edition, user_id)
    LEFT JOIN user_tip_years USING (user_id, year)
),

-- Every row that a full load builds, and whether the warehouse's keys accept it.
built_rows (table_name, accepted) AS (
    SELECT 'business', row_number() OVER (PARTITION BY business_id) = 1 FROM raw_business
    UNION ALL
    SELECT 'geolocation', true FROM locations
    UNION ALL
    SELECT 'users', true FROM raw_users
    UNION ALL
    SELECT 'checkins', day IS NOT NULL AND business_id IN (SELECT business_id FROM businesses)
    FROM checkin_days
    UNION ALL
    SELECT 'tips', user_id IN (SELECT user_id FROM raw_users) FROM kept_tips WHERE origin = 'tip'
    UNION ALL
    SELECT 'reviews', (user_id IS NULL OR user_id IN (SELECT user_id FROM raw_users))
        AND (business_id IS NULL OR business_id IN (SELECT business_id FROM businesses))
    FROM raw_reviews
    UNION ALL
    SELECT 'business_facts', true FROM business_facts WHERE edition = 'source'
    UNION ALL
    SELECT 'users_facts', year IS NOT NULL FROM user_facts WHERE edition = 'source'
),

load_report AS (
    SELECT table_name, count(accepted) AS built, count(*) FILTER (NOT accepted) AS rejected,
        count(*) FILTER (accepted) AS loaded
    FROM unnest([
        'business', 'geolocation', 'users', 'checkins', 'tips', 'reviews', 'business_facts',
        'users_facts'
    ]) AS tables (table_name)
    LEFT JOIN built_rows USING (table_name)
    GROUP BY table_name
)
