SELECT business_id, dense_rank() OVER (ORDER BY category)::INT AS category_id, category
FROM (
    SELECT DISTINCT business_id, trim(label, ' ') AS category
    FROM businesses, unnest(string_split(categories, ',')) AS pieces (label))
WHERE category <> ''
