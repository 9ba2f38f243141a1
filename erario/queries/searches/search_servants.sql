SELECT coalesce(cpf, '') AS cpf, nome, coalesce(orgaoservidorlotacao, '') AS orgao_lotacao,
    coalesce(cargo, '') AS cargo, coalesce(funcao, '') AS funcao
FROM raw_servidores
WHERE contains(lower(nome), 'ões') AND orgaoservidorexercicio = 'Secretaria de Albaval'
