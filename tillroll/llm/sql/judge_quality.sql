WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text FROM documents
),
split AS (
    SELECT *,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        regexp_extract_all(text, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
    FROM texts
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER five AS phrase
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(5) AS s(step)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, source,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        base_failed OR 4 * n_symbols > n_words OR 2 * n_dup_lines > len(lines) AS failed
    FROM split LEFT JOIN repeats USING (doc_id)
),
hosts AS (
    SELECT source, count(*) AS size, count(*) FILTER (failed) AS failures
    FROM measured
    WHERE source IS NOT NULL
    GROUP BY source
),
beta_prior AS (
    SELECT avg(failures / size) AS usual, var_samp(failures / size) AS spread,
        avg(1 / size) AS chance,
        (spread / (usual * (1 - usual)) - chance) / (1 - chance) AS correlation,
        CASE WHEN spread > 0 AND chance < 1 AND correlation > 0
            THEN least(greatest(1 / correlation - 1, 2), 1000) ELSE 1000 END AS strength
    FROM hosts
),
verdicts AS (
    SELECT source,
        (failures + usual * strength) / (size + strength) AS rate,
        rate > 0.5 AND rate - 2 * sqrt(rate * (1 - rate) / (size + strength + 1)) > usual AS is_poor
    FROM hosts, beta_prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT failed AND is_poor IS NOT TRUE AS kept,
    failed,
    rate AS host_failure_rate,
    is_poor IS TRUE AS host_rejected
FROM measured LEFT JOIN verdicts USING (source)
