WITH
weekdays AS (
    SELECT business_id, unnest(range(7)) AS weekday,
        unnest([
            hours.monday, hours.tuesday, hours.wednesday, hours.thursday, hours.friday,
            hours.saturday, hours.sunday
        ]) AS span
    FROM businesses
),
spans AS (
    SELECT business_id, weekday, n[1] * 60 + n[2] AS opens, n[3] * 60 + n[4] AS closes
    FROM (SELECT *, try_cast(regexp_split_to_array(span, '[:-]') AS INT[]) AS n FROM weekdays)
    WHERE regexp_full_match(span, '\d\d?:\d\d?-\d\d?:\d\d?')
        AND greatest(n[1], n[3]) <= 23 AND greatest(n[2], n[4]) <= 59
),
judged AS (
    SELECT business_id, EXISTS (
        SELECT 1 FROM spans s
        WHERE s.business_id = c.business_id AND (
            s.weekday = c.weekday AND clock >= opens AND (clock < closes OR closes <= opens)
            OR (s.weekday + 1) % 7 = c.weekday AND closes <= opens AND clock < closes)) AS inside
    FROM (
        SELECT business_id, isodow(time) - 1 AS weekday, hour(time) * 60 + minute(time) AS clock
        FROM checkins
        WHERE has_clock) c
),
weeks AS (
    SELECT business_id, sum(closes - opens + if(closes > opens, 0, 1440))::INT AS weekly_minutes
    FROM spans
    GROUP BY ALL
)
SELECT business_id, weekly_minutes, count(*) FILTER (inside) AS checkins_inside,
    count(*) FILTER (NOT inside) AS checkins_outside
FROM weeks LEFT JOIN judged USING (business_id)
GROUP BY ALL
