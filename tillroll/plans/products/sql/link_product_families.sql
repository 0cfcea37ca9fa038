WITH RECURSIVE products AS (
    SELECT jan_code, coalesce(sum(quantity), 0) AS units
    FROM receipt_lines WHERE jan_code <> '' GROUP BY jan_code
), namings AS (
    SELECT DISTINCT jan_code, maker, item_name FROM receipt_lines
    WHERE jan_code <> '' AND maker <> '' AND item_name <> ''
), links AS (
    SELECT a.jan_code, b.jan_code AS other FROM namings a JOIN namings b USING (maker, item_name)
), reached(jan_code, origin) AS (
    SELECT jan_code, jan_code FROM products
    UNION
    SELECT other, origin FROM reached JOIN links USING (jan_code) WHERE origin < other
), families AS (SELECT jan_code, min(origin) AS family_code FROM reached GROUP BY jan_code)
SELECT jan_code, family_code, count(*) OVER w AS family_size,
    (sum(units) OVER w)::BIGINT AS family_units
FROM families JOIN products USING (jan_code)
WINDOW w AS (PARTITION BY family_code)
