SELECT fetched_at::date AS fetch_day, count(*) AS records, count(DISTINCT deputado_id) AS deputados,
    sum(valorliquido)::decimal(28, 2) AS total,
    count(*) FILTER (12 * ano::bigint + mes < 12 * year(fetched_at) + month(fetched_at) - 3) AS old_records
FROM (SELECT DISTINCT * FROM raw_despesas)
GROUP BY fetch_day
