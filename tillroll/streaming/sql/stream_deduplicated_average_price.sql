SELECT location, sum(quantity)::BIGINT AS units, sum(amount)::BIGINT AS sales,
    sign(sales) * sign(units) * ((200 * abs(sales) + abs(units)) // nullif(2 * abs(units), 0)) / 100
        AS avg_unit_price
FROM first_deliveries
WHERE is_target AND location IS NOT NULL AND amount IS NOT NULL
GROUP BY location
