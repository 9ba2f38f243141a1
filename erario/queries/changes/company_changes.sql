SELECT cnpj, seq, earlier.capital AS capital_before, later.capital AS capital_after,
    earlier.status AS status_before, later.status AS status_after,
    len([name FOR name IN later.partners IF NOT list_contains(earlier.partners, name)])::integer AS partners_joined,
    len([name FOR name IN earlier.partners IF NOT list_contains(later.partners, name)])::integer AS partners_left
FROM (
    SELECT *, lag(later) OVER (PARTITION BY cnpj ORDER BY seq) AS earlier
    FROM (
        SELECT cnpj, seq, {
            capital: capital_social, status: nullif(descricao_situacao_cadastral, ''),
            partners: coalesce(list_distinct([entry.nome_socio FOR entry IN qsa IF entry.nome_socio <> '']), [])
        } AS later
        FROM raw_empresas WHERE cnpj <> ''
    )
)
WHERE earlier IS NOT NULL AND (
    capital_before IS DISTINCT FROM capital_after OR status_before IS DISTINCT FROM status_after
    OR partners_joined + partners_left > 0
)
