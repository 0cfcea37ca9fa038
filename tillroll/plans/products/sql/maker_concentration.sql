WITH makers AS (
    SELECT category_name, sale_month, maker, sum(line_total) AS taken
    FROM till_lines
    WHERE category_name IS NOT NULL AND sale_date IS NOT NULL AND maker <> ''
    GROUP BY ALL HAVING taken > 0
), shares AS (
    SELECT *, taken / sum(taken) OVER (PARTITION BY category_name, sale_month) AS share FROM makers
)
SELECT category_name, sale_month, count(*) AS maker_count, sum(taken)::BIGINT AS sales,
    first(maker ORDER BY taken DESC, maker) AS top_maker, max(share) AS top_share,
    sum(share * share) AS concentration
FROM shares
GROUP BY ALL
