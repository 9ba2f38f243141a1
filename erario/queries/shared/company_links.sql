-- uses: company_records, partner_entries
-- Both directions of every link between companies: a shared partner, or one among the partners of the other.
SELECT a.cnpj AS src, b.cnpj AS dst FROM partner_entries a JOIN partner_entries b USING (nome_socio, cnpj_cpf_do_socio)
UNION
SELECT unnest([p.cnpj, c.cnpj]), unnest([c.cnpj, p.cnpj])
FROM partner_entries p JOIN company_records c ON c.cnpj = p.cnpj_cpf_do_socio
