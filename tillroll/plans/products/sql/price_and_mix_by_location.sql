WITH priced AS (
    SELECT location, quantity, amount,
        sum(amount) OVER product / sum(quantity) OVER product AS chain_price,
        sum(amount) OVER () / sum(quantity) OVER () AS overall_price
    FROM till_lines
    WHERE is_target AND unit_price > 0 AND quantity > 0 AND location IS NOT NULL AND jan_code <> ''
    WINDOW product AS (PARTITION BY jan_code)
)
SELECT location, sum(quantity)::BIGINT AS units, sum(amount) / units AS avg_price,
    sum(quantity * chain_price) / units AS avg_chain_price,
    avg_price / avg_chain_price AS price_index, avg_chain_price / max(overall_price) AS mix_index
FROM priced
GROUP BY location
